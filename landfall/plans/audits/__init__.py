"""Jobs that audit offset progress and message delivery."""
