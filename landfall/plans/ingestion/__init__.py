"""Jobs that ingest streams into tables."""
