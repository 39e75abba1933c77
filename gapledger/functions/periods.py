"""Calendar periods. Weeks start on Monday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapledger.spec import DAY

# SQL for the period start date at each granularity.
PERIOD_START = {
    "day": DAY,
    "week": f"trunc({DAY}, 'week')",
    "month": f"trunc({DAY}, 'month')",
}


def month_start() -> Column:
    return F.expr(f"{PERIOD_START['month']} AS month_start")


def explode_periods(*kinds: str) -> Column:
    """Return a generator expression that emits a (`period_kind`, `period_start`) row for each of `kinds`."""
    structs = (
        f"struct('{kind}' AS period_kind, {PERIOD_START[kind]} AS period_start)"
        for kind in kinds
    )
    return F.inline(F.expr(f"array({', '.join(structs)})"))
