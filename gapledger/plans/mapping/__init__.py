"""Jobs that resolve and audit the mapping."""
