"""Sinks: partitioned tables that store their writers' offsets with the data."""
