"""Ingest message streams into partitioned data lake tables exactly once, and maintain those tables."""

__version__ = "0.1.0"
