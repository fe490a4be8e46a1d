"""Jobs that validate, convert and profile JSON payloads."""
