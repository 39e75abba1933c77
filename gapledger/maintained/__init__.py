"""Incrementally maintained tables. Loads are idempotent and safe to interrupt."""
