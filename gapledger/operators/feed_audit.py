"""Audit feeds for issues that cleaning hides: unparseable values, duplicates, funnel violations and late rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.cells import is_blank, to_count, to_number
from gapledger.operators.feeds import (
    union_lead_metrics,
    summed,
    get_invalid_rows,
    usable_rows,
    with_feed_name,
)
from gapledger.spec import BUYER, DAY, SERVER, STUDIO, SUM_TOLERANCE, Feed

# For each feed, maps a count column to the column that is its upper bound.
_FUNNEL_BOUNDS = {
    BUYER: {"buyer_shown": "buyer_requested", "buyer_clicks": "buyer_raw_clicks"},
    SERVER: {"server_clicks": "server_impressions"},
    STUDIO: {"studio_loaded": "studio_requested", "studio_rendered": "studio_loaded"},
}

_CELL_MEASURES = {
    "n_cells": "count(*)",
    "n_blank": "count_if(fault = 'blank')",
    "n_unreadable": "count_if(fault <> 'blank')",
    "n_with_comma": "count_if(fault = 'comma')",
    "n_negative": "count_if(number < 0)",
    "n_fractional": "count_if(number <> rint(number))",
    "total_count": "sum(number)",
}


def get_quarantined_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid rows with their raw values and `lead_count`, using column names common to all feeds."""
    return (
        with_feed_name(get_invalid_rows(raw_df, feed), feed)
        .withColumn(
            "lead_count", to_count(feed.lead, raw_df.schema[feed.lead].dataType)
        )
        .selectExpr("*", f"string({DAY}) AS raw_date", "string(feed_id) AS raw_id")
        .drop(DAY, "feed_id")
    )


def profile_cells(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row of data quality statistics per count column, even if the feed is empty."""
    stack_args = ", ".join(f"'{metric}', string({metric})" for metric in feed.counts)
    error_type = (
        F.when(F.col("number").isNotNull(), None)
        .when(is_blank("cell"), "blank")
        .when(to_number("replace(cell, ',')").isNotNull(), "comma")
        .otherwise("junk")
    )
    stats_df = (
        raw_df.selectExpr(f"stack({len(feed.counts)}, {stack_args}) AS (metric, cell)")
        .withColumn("number", to_number("cell"))
        .withColumn("fault", error_type)
        .groupBy("metric")
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _CELL_MEASURES.items()
            )
        )
    )
    metrics_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(feed.counts))).alias("metric")
    )
    return metrics_df.join(stats_df, "metric", "left").selectExpr(
        "metric",
        f"'{feed.name}' AS feed",
        *(f"coalesce({name}, 0) AS {name}" for name in _CELL_MEASURES),
    )


def copies(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one parsed row for each set of two or more valid rows with identical raw values.

    Raw values are compared first, so only the few duplicated rows need to be parsed.
    """
    grouped_df = raw_df.groupBy(*feed.cells).agg(
        F.expr("min(row_ord) AS first_row_ord"), F.expr("count(*) AS n_copies")
    )
    return usable_rows(grouped_df.where("n_copies > 1"), feed)


def find_duplicate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per set of duplicates, with the volume its extra rows add to the feed's lead metric."""
    return with_feed_name(copies(raw_df, feed), feed).selectExpr(
        "feed",
        "first_row_ord",
        "feed_id",
        DAY,
        "n_copies",
        f"{feed.lead} * (n_copies - 1) AS excess_lead",
    )


def funnel_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the IDs and days for which a count exceeds its upper bound in the funnel."""
    check_structs = ", ".join(
        f"struct('{metric}' AS metric, {metric} AS metric_sum, {upper_bound} AS bound_sum)"
        for metric, upper_bound in _FUNNEL_BOUNDS[feed].items()
    )
    return (
        with_feed_name(summed(raw_df, feed), feed)
        .selectExpr("*", f"inline(array({check_structs}))")
        .where(f"metric_sum - bound_sum > {SUM_TOLERANCE}")
        .select("metric", "feed_id", DAY, "feed", "metric_sum", "bound_sum")
    )


def compute_arrival_delays(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count valid rows by feed and arrival delay in days, with the cumulative share of rows received."""
    feed_window = Window.partitionBy("feed")
    cumulative_rows = F.sum("n_rows").over(feed_window.orderBy("delay_days"))
    return (
        union_lead_metrics(feeds)
        .groupBy("feed", F.expr(f"datediff(date(received_at), {DAY}) AS delay_days"))
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(lead) AS lead_sum"))
        .withColumn(
            "arrived_share", cumulative_rows / F.sum("n_rows").over(feed_window)
        )
    )
