"""Jobs for write modes, schema evolution, compression and catalog registration."""
