"""Data quality and metadata gates, with supporting diagnostics."""
