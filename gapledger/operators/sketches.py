"""Monitoring metrics built from mergeable summaries, so tasks shuffle compact aggregation state instead of rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.functions.periods import month_start, explode_periods
from gapledger.operators.feeds import union_lead_metrics
from gapledger.spec import DAY, GAPS, Feed
from gapledger.storage.workspace import materialize

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2^15 registers give a standard error of 0.6% and near-exact counts at low cardinality.
_LOG2_REGISTERS = 15


def estimate_active_ids(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count valid rows and estimate distinct IDs for each feed by day, week and month.

    Builds one HyperLogLog sketch per feed and day, then merges them for the weekly and monthly estimates.
    """
    return (
        union_lead_metrics(feeds)
        .groupBy("feed", DAY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.hll_sketch_agg("feed_id", _LOG2_REGISTERS).alias("ids"),
        )
        .select("*", explode_periods("day", "week", "month"))
        .groupBy("feed", "period_kind", "period_start")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS approx_ids"),
        )
    )


def find_heavy_hitters(
    feeds: Mapping[Feed, DataFrame], min_share: float = 0.001
) -> DataFrame:
    """Return IDs that account for at least `min_share` of their feed's positive lead metric volume in a month.

    Partial aggregation by ID and month reduces the data about as much as a frequency sketch would, and is
    exact. The monthly totals have only three rows per calendar month, so they are broadcast.
    """
    month_keys = ["feed", "month_start"]
    weights_df = materialize(
        union_lead_metrics(feeds)
        .groupBy("feed", month_start(), "feed_id")
        .agg(F.expr("sum(greatest(lead, 0)) AS approx_weight"))
        .where("approx_weight > 0")
    )
    totals_df = weights_df.groupBy(month_keys).agg(
        F.expr("sum(approx_weight) AS month_weight")
    )
    tolerance_factor = 1 - 1e-9
    return weights_df.join(F.broadcast(totals_df), month_keys).where(
        F.col("approx_weight") >= F.col("month_weight") * (min_share * tolerance_factor)
    )


def estimate_gap_quantiles(
    group_days_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate five quantiles of each daily gap per month, with a relative rank error of at most `rank_error`."""
    probabilities_sql = ", ".join(map(str, _QUANTILES.values()))
    gap_structs_sql = ", ".join(
        f"""struct('{gap.name}' AS gap_name, count({gap.name}) AS n_values,
                   percentile_approx({gap.name}, array({probabilities_sql}), {round(1 / rank_error)}) AS quantiles)"""
        for gap in GAPS
    )
    return (
        group_days_df.withColumns(gap_columns())
        .groupBy(month_start())
        .agg(F.expr(f"array({gap_structs_sql}) AS gaps"))
        .selectExpr("month_start", "inline(gaps)")
        .where("n_values > 0")
        .selectExpr(
            "gap_name",
            "month_start",
            "n_values",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )
