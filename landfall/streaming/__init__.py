"""Structured Streaming jobs: exactly-once ingestion and stateful monitors."""
