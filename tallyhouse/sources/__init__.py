"""Data sources and sinks: exports, CSV deliveries, stored tables and stored models."""
