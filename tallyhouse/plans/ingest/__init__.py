"""Jobs that ingest source files into clean tables."""
