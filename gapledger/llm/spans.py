"""Helpers for text spans: structs of `kind`, `start` and exclusive `end`, with zero-based code point offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, preserving their order."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
