"""Test data builders, reference implementations and assertion helpers."""
