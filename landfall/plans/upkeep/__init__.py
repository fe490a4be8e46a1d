"""Maintenance and repair jobs for landed tables."""
