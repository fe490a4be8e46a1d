"""Stream settings and declared table schemas."""
