"""Jobs that read and profile topics."""
