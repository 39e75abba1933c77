"""Jobs that clean, aggregate and validate the feeds."""
