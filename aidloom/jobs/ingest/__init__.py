"""Jobs that ingest raw sources and report data quality issues."""
