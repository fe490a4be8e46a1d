"""Jobs that monitor streams."""
