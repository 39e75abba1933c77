"""Gap trends: period aggregates, rolling sums, streaks and rankings.

All functions take daily group metrics. These have at most one row per group and calendar day, regardless of
feed volume, so a group's window partition is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.figures import exceeds_limit, gap_columns, gap_pct, sum_columns
from gapledger.functions.periods import month_start, explode_periods
from gapledger.spec import DAY, FEEDS, GROUP_COLUMNS, MAIN_GAP, METRICS
from gapledger.storage.workspace import materialize

HAS_BOTH_SIDES = "buyer_block AND server_block"

_MAIN_GAP_METRICS = (MAIN_GAP.base, MAIN_GAP.other)


def period_gaps(group_days_df: DataFrame) -> DataFrame:
    """Sum each group's metrics by week and by month, and compute rounded gaps from the totals."""
    return (
        group_days_df.select("*", explode_periods("week", "month"))
        .groupBy(*GROUP_COLUMNS, "period_kind", "period_start")
        .agg(F.expr("count(*) AS n_days"), *sum_columns(METRICS))
        .withColumns(gap_columns(rounded=True))
    )


def rolling_gaps(group_days_df: DataFrame) -> DataFrame:
    """Compute the buyer-server gap per group and day, over the trailing seven calendar days and cumulatively."""
    group_window = Window.partitionBy(*GROUP_COLUMNS).orderBy("day_number")
    rolling_window = group_window.rangeBetween(-6, 0)
    cumulative_window = group_window.rangeBetween(Window.unboundedPreceding, 0)
    return (
        group_days_df.where(HAS_BOTH_SIDES)
        .withColumn("day_number", F.unix_date(DAY))
        .withColumns(
            {
                "n_days_7d": F.count("*").over(rolling_window),
                "requested_7d": F.sum("buyer_requested").over(rolling_window),
                "server_7d": F.sum("server_impressions").over(rolling_window),
                "requested_to_date": F.sum("buyer_requested").over(cumulative_window),
                "server_to_date": F.sum("server_impressions").over(cumulative_window),
            }
        )
        .select(
            *GROUP_COLUMNS,
            DAY,
            "n_days_7d",
            "requested_7d",
            "server_7d",
            gap_pct("requested_7d", "server_7d").alias("gap_7d_pct"),
            "requested_to_date",
            "server_to_date",
            gap_pct("requested_to_date", "server_to_date").alias("gap_to_date_pct"),
        )
    )


def find_breach_streaks(
    group_days_df: DataFrame, limit_pct: float = 10, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which the buyer-server gap exceeds `limit_pct`."""
    breaches_df = group_days_df.where(exceeds_limit(*_MAIN_GAP_METRICS, limit_pct))
    streaks_df = _aggregate_consecutive_days(
        breaches_df, GROUP_COLUMNS, *sum_columns(_MAIN_GAP_METRICS)
    )
    return streaks_df.where(F.col("n_days") >= min_days).withColumns(
        gap_columns([MAIN_GAP])
    )


def find_missing_spans(group_days_df: DataFrame) -> DataFrame:
    """Find spans of consecutive days on which a group is active but one of its mapped feeds has no data."""
    missing_feed_exprs = (
        f"if({feed.block} AND NOT {feed.reported}, '{feed.name}', NULL)"
        for feed in FEEDS
    )
    missing_feeds_df = group_days_df.selectExpr(
        *GROUP_COLUMNS, DAY, f"explode(array({', '.join(missing_feed_exprs)})) AS feed"
    )
    return _aggregate_consecutive_days(
        missing_feeds_df.where("feed IS NOT NULL"), [*GROUP_COLUMNS, "feed"]
    )


def rank_worst_groups_by_month(group_days_df: DataFrame, top: int = 20) -> DataFrame:
    """Return each month's `top` groups by disputed impressions, with their share of the monthly disputed total.

    Each task keeps only its local `top` rows per month before the ranking shuffle. The totals, one row per
    calendar month, are aggregated separately and broadcast.
    """
    monthly_df = materialize(
        group_days_df.where(HAS_BOTH_SIDES)
        .groupBy(month_start(), *GROUP_COLUMNS)
        .agg(*sum_columns(_MAIN_GAP_METRICS))
        .withColumn("disputed", F.expr("abs(buyer_requested - server_impressions)"))
        .where("disputed > 0")
    )
    totals_df = monthly_df.groupBy("month_start").agg(
        F.expr("sum(disputed) AS all_disputed")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("disputed"), "group_key", "group_level"
    )
    return (
        monthly_df.withColumn("rank_pos", F.row_number().over(rank_window))
        .where(F.col("rank_pos") <= top)
        .join(F.broadcast(totals_df), "month_start")
        .selectExpr(
            "month_start",
            "rank_pos",
            *GROUP_COLUMNS,
            *_MAIN_GAP_METRICS,
            "disputed",
            "disputed / all_disputed AS disputed_share",
        )
        .withColumns(gap_columns([MAIN_GAP], rounded=True))
    )


def summarize_rule_breaches(group_days_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Summarize days compared, days breached and the largest gap for each rule and group with a breach.

    Rules with an unknown metric or no limit are skipped. The plan is built from the distinct metric pairs
    in use (at most 15 x 15), and the rules are then joined on the metric pair.
    """
    pair_columns = ["base_metric", "other_metric"]
    is_known_metric = [F.col(column).isin(*METRICS) for column in pair_columns]
    rules_df = rules_df.where(is_known_metric[0] & is_known_metric[1]).dropna(
        subset="limit_pct"
    )
    metric_pairs = sorted(rules_df.select(pair_columns).distinct().collect()) or [
        _MAIN_GAP_METRICS
    ]
    comparisons_sql = ", ".join(
        f"struct('{base}' AS base_metric, '{other}' AS other_metric, {base} AS base, {other} AS other)"
        for base, other in metric_pairs
    )
    return (
        group_days_df.selectExpr(
            *GROUP_COLUMNS, DAY, f"inline(array({comparisons_sql}))"
        )
        .withColumn("gap", gap_pct("base", "other"))
        .where("gap IS NOT NULL")
        .join(rules_df, pair_columns)
        .withColumn("breached", exceeds_limit("base", "other", F.col("limit_pct")))
        .groupBy("rule_id", *GROUP_COLUMNS)
        .agg(
            F.expr("count(*) AS n_compared"),
            F.expr("count_if(breached) AS n_breached"),
            F.expr(f"min(if(breached, {DAY}, NULL)) AS first_breach"),
            F.expr(f"max(if(breached, {DAY}, NULL)) AS last_breach"),
            F.expr("max(if(breached, abs(gap), NULL)) AS max_abs_gap_pct"),
        )
        .where("n_breached > 0")
    )


def _aggregate_consecutive_days(
    daily_df: DataFrame, partition_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive calendar days within a partition into one row (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(DAY)
    )
    return (
        daily_df.withColumn("run", F.unix_date(DAY) - row_number)
        .groupBy(*partition_columns, "run")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.expr("count(*) AS n_days"),
            *aggregates,
        )
        .drop("run")
    )
