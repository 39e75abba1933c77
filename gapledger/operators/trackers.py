"""Use reports from third-party ad servers (trackers) in place of the server feed, or compare them with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns, gap_pct, gross_columns
from gapledger.operators.alignment import Alignment
from gapledger.operators.feeds import summed
from gapledger.operators.hierarchy import Hierarchy
from gapledger.sources.tables import Inputs
from gapledger.spec import COUNTS, DAY, GAP_NAMES, GAPS, GROUP_COLUMNS, SERVER
from gapledger.storage.workspace import materialize

_COMPARED_COUNTS = [
    count for count in COUNTS if any(count in (gap.base, gap.other) for gap in GAPS)
]


def summarize_by_tracker(inputs: Inputs, trackers_df: DataFrame) -> DataFrame:
    """Compute group totals and gaps, replacing the server feed with each tracker that reports the group's server ID.

    Buyer and studio totals do not depend on the tracker, so they are computed only once.

    Args:
        inputs: The mapping and the buyer and studio feeds.
        trackers_df: Raw rows with the server feed's schema plus a `tracker` column.
    """
    hierarchy = Hierarchy.of(inputs.mapping, [*inputs.feeds, SERVER])
    group_totals_df = Alignment.of(hierarchy, inputs.feeds, by=()).all_group_totals()
    tracker_totals_df = summed(trackers_df, SERVER, by=["tracker"]).withColumns(
        gross_columns([SERVER])
    )
    return (
        hierarchy.join(
            group_totals_df.drop(*SERVER.metrics), tracker_totals_df, "server_id"
        )
        .withColumns(gap_columns(rounded=True))
        .selectExpr("tracker", *GROUP_COLUMNS, *_COMPARED_COUNTS, *GAP_NAMES)
    )


def compare_with_server(server_df: DataFrame, trackers_df: DataFrame) -> DataFrame:
    """Compare each tracker with the primary server by ID, returning date coverage and the gaps on overlapping days."""
    server_daily_df = materialize(
        summed(server_df, SERVER).select(
            "server_id", DAY, "server_impressions", "server_clicks"
        )
    )
    server_day_counts_df = server_daily_df.groupBy("server_id").agg(
        F.expr("count(*) AS n_server")
    )
    tracker_daily_df = summed(trackers_df, SERVER, by=["tracker", DAY]).selectExpr(
        "tracker",
        "server_id",
        DAY,
        "server_impressions AS tracker_impressions",
        "server_clicks AS tracker_clicks",
    )
    count_columns = [
        "server_impressions",
        "tracker_impressions",
        "server_clicks",
        "tracker_clicks",
    ]
    is_matched = "server_impressions IS NOT NULL"
    return (
        tracker_daily_df.join(server_daily_df, ["server_id", DAY], "left")
        .groupBy("tracker", "server_id")
        .agg(
            F.expr("count(*) AS n_tracker"),
            F.expr(f"count_if({is_matched}) AS n_both"),
            *(
                F.expr(f"sum(if({is_matched}, {count}, 0)) AS {count}")
                for count in count_columns
            ),
        )
        .join(server_day_counts_df, "server_id", "left")
        .select(
            "tracker",
            "server_id",
            "n_both",
            F.expr("n_tracker - n_both AS n_tracker_only"),
            F.expr("coalesce(n_server, 0) - n_both AS n_server_only"),
            *count_columns,
            gap_pct("server_impressions", "tracker_impressions", rounded=True).alias(
                "impression_gap_pct"
            ),
            gap_pct("server_clicks", "tracker_clicks", rounded=True).alias(
                "click_gap_pct"
            ),
        )
    )
