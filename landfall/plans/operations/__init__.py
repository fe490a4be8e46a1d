"""Jobs for operating and sizing the runners."""
