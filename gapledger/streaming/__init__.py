"""Structured Streaming jobs that incrementally update stored results, exactly once across restarts."""
