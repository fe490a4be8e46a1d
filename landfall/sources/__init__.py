"""Record sources: a message broker, archived files or an archive replay."""
