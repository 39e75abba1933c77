"""Jobs that handle late-arriving rows, corrections and mapping changes."""
