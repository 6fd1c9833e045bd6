"""Table ingestion, appends and migrations."""
