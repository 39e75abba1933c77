"""Metric expressions: sums, gross counts, gaps and threshold checks."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapledger.spec import FEEDS, GAPS, SUM_TOLERANCE, Feed, Gap


def gap_pct(base: str, other: str, *, rounded: bool = False) -> Column:
    """Compute `base - other` as a percentage of `base`; return null if `base` is 0 or either value is null."""
    gap_sql = f"try_divide({base} - {other}, {base}) * 100"
    return F.expr(rounded_pct_sql(gap_sql) if rounded else gap_sql)


def rounded_pct_sql(gap_sql: str) -> str:
    """Build SQL that rounds a gap for display in totals: two decimals, ties to even, no negative zero."""
    return f"rint({gap_sql} * 100) / 100 + 0D"


def gap_columns(
    gaps: Iterable[Gap] = GAPS, *, rounded: bool = False
) -> dict[str, Column]:
    """Return a `withColumns` mapping that computes the given gaps."""
    return {gap.name: gap_pct(gap.base, gap.other, rounded=rounded) for gap in gaps}


def gross_columns(feeds: Iterable[Feed] = FEEDS) -> dict[str, Column]:
    """Return a `withColumns` mapping that computes the feeds' gross counts, which include invalid traffic."""
    return {
        name: F.expr(" + ".join(metrics))
        for feed in feeds
        for name, metrics in feed.gross_counts.items()
    }


def exceeds_limit(base: str, other: str, limit_pct: Column | float) -> Column:
    """Check whether the absolute gap exceeds the limit; return null where the gap is undefined.

    Cross-multiplying instead of dividing ensures integer counts exactly at the limit are never flagged as a breach.
    A constant limit is first reduced to lowest terms: for 10%, ten times the difference must exceed the base.
    """
    if isinstance(limit_pct, Column):
        numerator, denominator = limit_pct, 100
    else:
        numerator, denominator = map(
            float, (Fraction(str(limit_pct)) / 100).as_integer_ratio()
        )
    abs_base = F.abs(base)
    return F.when(
        abs_base != 0,
        F.abs(F.col(base) - F.col(other)) * denominator > abs_base * numerator,
    )


def differs(left: str, right: str) -> Column:
    """Check whether two sums differ by more than `SUM_TOLERANCE`, or exactly one of them is null."""
    exceeds_tolerance = f"abs({left} - {right}) > {SUM_TOLERANCE}"
    return F.expr(
        f"coalesce({exceeds_tolerance}, ({left} IS NULL) <> ({right} IS NULL))"
    )


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def zero_filled_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces nulls with 0 in the given columns."""
    return {column: F.expr(f"coalesce({column}, 0)") for column in columns}
