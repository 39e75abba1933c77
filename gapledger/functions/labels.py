"""String expressions that format IDs as report labels and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_list(column: str) -> Column:
    """Aggregate distinct IDs into a lexicographically sorted, comma-separated string; null if there are none.

    The result is a single value that grows with the number of IDs. Callers build it once per parent
    from the mapping, never from feed rows, and attach it after all metrics are aggregated.
    """
    return F.expr(f"listagg(DISTINCT {column}, ',') WITHIN GROUP (ORDER BY {column})")


def id_count(column: str) -> Column:
    """Count the IDs in an `id_list` string from its separators. This is safe because IDs contain no commas."""
    return F.expr(
        f"bigint(coalesce(octet_length({column}) - octet_length(replace({column}, ',')) + 1, 0))"
    )


def safe_folder_name(column: str) -> Column:
    """Build a filesystem-safe name. A hash suffix keeps values distinct, even if they differ only in case."""
    slug = f"left(regexp_replace({column}, '[^A-Za-z0-9]+', '_'), 40)"
    return F.expr(f"concat({slug}, '-', left(sha2({column}, 256), 16))")
