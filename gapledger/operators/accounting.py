"""Volume reconciliation: attribute discrepancies to their causes and trace totals across the hierarchy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns, gap_pct
from gapledger.operators.alignment import Alignment
from gapledger.operators.feeds import union_lead_metrics, summed
from gapledger.operators.frames import union_by_name
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.mapping import get_distinct_links, explode_mapping_ids
from gapledger.operators.mapping_audit import FEED_ID_COLUMNS, count_pool_usage
from gapledger.operators.skew import (
    HotKeys,
    salted_join,
    bridge_join,
    fits_broadcast,
    estimate_partition_count,
)
from gapledger.operators.trends import HAS_BOTH_SIDES
from gapledger.spec import (
    BUYER,
    DAY,
    GROUP_COLUMNS,
    SERVER,
    STUDIO,
    Feed,
    get_gaps_for_metrics,
)
from gapledger.storage.workspace import materialize, stored

_FEED_PAIRS = ((BUYER, SERVER), (BUYER, STUDIO), (STUDIO, SERVER))
_PLACEMENT_COUNTS = (
    "buyer_requested",
    "buyer_clicks",
    "studio_loaded",
    "studio_clicks",
)

# Maps each step from raw feed to reports to the SQL for the contribution of one ID's dated or undated volume.
_WATERFALL = {
    "raw_sum": "lead",
    "undated_sum": "if(dated, 0, lead)",
    "no_id_sum": "if(dated AND feed_id IS NULL, lead, 0)",
    "unmapped_sum": "if(dated AND feed_id IS NOT NULL AND n_uses IS NULL, lead, 0)",
    "left_out_sum": "if(dated AND n_uses = 0, lead, 0)",
    "counted_again_sum": "if(dated AND n_uses > 1, lead * (n_uses - 1), 0)",
}


def gap_breakdown(group_days: DataFrame) -> DataFrame:
    """Decompose each group's requested minus server impressions into five additive components."""
    both_reported = "buyer_reported AND server_reported"
    return (
        group_days.where(HAS_BOTH_SIDES)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.expr("sum(buyer_requested) - sum(server_impressions) AS difference"),
            F.expr("sum(if(server_reported, 0, buyer_requested)) AS server_missing"),
            F.expr("sum(if(buyer_reported, 0, -server_impressions)) AS buyer_missing"),
            F.expr(
                f"sum(if({both_reported}, buyer_requested - buyer_shown, 0)) AS not_shown"
            ),
            F.expr(
                f"sum(if({both_reported}, server_invalid_impressions, 0)) AS invalid_traffic"
            ),
            F.expr(
                f"sum(if({both_reported}, buyer_shown - server_total_impressions, 0)) AS unexplained"
            ),
        )
    )


def placement_gaps(slice_totals: DataFrame) -> DataFrame:
    """Return each studio placement's totals, gaps against the buyer and share of its group's discrepancy.

    `disputed_share` is the placement's absolute difference divided by the group's sum of those, or null if that is 0.
    """
    placements = materialize(
        slice_totals.where("buyer_block AND studio_block").selectExpr(
            *GROUP_COLUMNS,
            "studio_id",
            *_PLACEMENT_COUNTS,
            "abs(buyer_requested - studio_loaded) AS disputed",
        )
    )
    group_discrepancies = placements.groupBy(*GROUP_COLUMNS).agg(
        F.expr("sum(disputed) AS group_disputed")
    )
    return (
        salted_join(placements, group_discrepancies, ["group_level", "group_key"])
        .selectExpr(
            *placements.columns,
            "try_divide(disputed, group_disputed) AS disputed_share",
        )
        .withColumns(gap_columns(get_gaps_for_metrics(_PLACEMENT_COUNTS), rounded=True))
    )


def network_gaps(mapping: DataFrame, feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute daily gaps for each pair of feeds, over the distinct IDs that the mapping links to the other feed.

    The partition count scales with the input row count, so the data per task stays bounded as the feeds grow.
    """
    link_structs_sql = ", ".join(
        f"""struct('{base.name}' AS base_feed, '{other.name}' AS other_feed, '{side.name}' AS feed,
                   {side.id_column} AS feed_id, {partner.id_column} AS partner_id)"""
        for base, other in _FEED_PAIRS
        for side, partner in ((base, other), (other, base))
    )
    linked_ids = materialize(
        mapping.selectExpr(f"inline(array({link_structs_sql}))")
        .dropna()
        .drop("partner_id")
        .distinct()
    )
    n_partitions = estimate_partition_count(
        union_by_name(
            df.select(F.lit(0).alias("row")) for df in (linked_ids, *feeds.values())
        )
    )
    lead_metrics = (
        union_lead_metrics(feeds)
        .select(*FEED_ID_COLUMNS, DAY, "lead")
        .repartition(n_partitions, *FEED_ID_COLUMNS, DAY)
    )
    daily_totals = lead_metrics.groupBy(*FEED_ID_COLUMNS, DAY).agg(
        F.expr("sum(lead) AS lead")
    )
    if fits_broadcast(linked_ids):
        linked_ids = F.broadcast(linked_ids)
    else:
        # Each ID has one row per day and at most two links, so the join key is not skewed.
        daily_totals, linked_ids = daily_totals.repartition(
            n_partitions, *FEED_ID_COLUMNS
        ), linked_ids.repartition(n_partitions, *FEED_ID_COLUMNS).hint("shuffle_hash")
    return (
        daily_totals.join(linked_ids, list(FEED_ID_COLUMNS))
        .groupBy("base_feed", "other_feed", DAY)
        .agg(
            F.expr("count_if(feed = base_feed) AS n_base_ids"),
            F.expr("count_if(feed = other_feed) AS n_other_ids"),
            F.expr("sum(if(feed = base_feed, lead, 0)) AS base_sum"),
            F.expr("sum(if(feed = other_feed, lead, 0)) AS other_sum"),
        )
        .withColumn("gap_pct", gap_pct("base_sum", "other_sum"))
    )


def volume_waterfall(
    hierarchy: Hierarchy, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return one row per feed with the raw, dropped, double-counted and reported volume of its lead metric.

    `reported_sum` is not derived from the other columns. It is aggregated through the hierarchy the same way as
    the reports, so it provides an independent reconciliation check. Each feed is still read only once.
    """
    hierarchy = hierarchy.stored_for_routing()
    volumes = stored(
        union_lead_metrics(feeds, usable_only=False)
        .groupBy(*FEED_ID_COLUMNS, F.expr(f"{DAY} IS NOT NULL AS dated"))
        .agg(F.expr("sum(lead) AS lead"))
    )
    step_volumes = volumes.join(
        _count_id_uses(hierarchy), FEED_ID_COLUMNS, "left"
    ).selectExpr(
        "feed", *(f"{step_sql} AS {step}" for step, step_sql in _WATERFALL.items())
    )
    group_totals = Alignment.of_leads(
        hierarchy, volumes.where("dated"), by=()
    ).per_group()
    stack_args = ", ".join(f"'{feed.name}', {feed.lead}" for feed in feeds)
    reported_volumes = group_totals.selectExpr(
        f"stack({len(feeds)}, {stack_args}) AS (feed, reported_sum)"
    )
    feed_names = F.explode(F.lit([feed.name for feed in feeds])).alias("feed")
    return (
        union_by_name(
            [
                step_volumes,
                reported_volumes,
                volumes.sparkSession.range(1, numPartitions=1).select(feed_names),
            ]
        )
        .groupBy("feed")
        .agg(
            *(
                F.expr(f"coalesce(sum({step}), 0) AS {step}")
                for step in (*_WATERFALL, "reported_sum")
            )
        )
    )


def server_shares(mapping: DataFrame, buyer: DataFrame, server: DataFrame) -> DataFrame:
    """Allocate each mapped server ID's daily impressions to its creatives in proportion to requested impressions.

    On days with no requested impressions, the server impressions are kept in one row with a null `creative_id`.
    """
    creative_links = get_distinct_links(mapping, "server_id", "creative_id")
    daily_requests = (
        summed(buyer, BUYER)
        .select("creative_id", DAY, "buyer_requested")
        .where("buyer_requested > 0")
    )
    mapped_requests = stored(
        bridge_join(creative_links, daily_requests, ["creative_id"])
    )
    request_totals = mapped_requests.groupBy("server_id", DAY).agg(
        F.expr("sum(buyer_requested) AS all_requested")
    )
    server_days = stored(
        summed(server, SERVER)
        .select("server_id", DAY, "server_impressions")
        .join(get_distinct_links(mapping, "server_id"), "server_id")
        .join(request_totals, ["server_id", DAY], "left")
    )
    allocatable = HotKeys.find(creative_links, ["server_id"]).join(
        mapped_requests, server_days, ["server_id"], also_on=[DAY]
    )
    allocation_sql = (
        "server_impressions * buyer_requested / all_requested AS allocated_impressions"
    )
    unallocated = server_days.where("all_requested IS NULL")
    return union_by_name(
        [
            allocatable.selectExpr(
                "server_id", DAY, "creative_id", "buyer_requested", allocation_sql
            ),
            unallocated.selectExpr(
                "server_id", DAY, "server_impressions AS allocated_impressions"
            ),
        ]
    )


def _count_id_uses(hierarchy: Hierarchy) -> DataFrame:
    """Count how many times each mapped ID contributes to the group totals."""
    slices = hierarchy.slices
    usage_dfs = [
        explode_mapping_ids(hierarchy.mapping).selectExpr("feed", "mapped_id", "0L"),
        count_pool_usage(hierarchy).selectExpr("'buyer'", "creative_id", "n_slices"),
        slices.where("studio_block").selectExpr("'studio'", "studio_id", "1L"),
        slices.where("server_block AND first_slice").selectExpr(
            "'server'", "server_id", "1L"
        ),
    ]
    return (
        union_by_name(df.toDF(*FEED_ID_COLUMNS, "n_uses") for df in usage_dfs)
        .groupBy(FEED_ID_COLUMNS)
        .agg(F.expr("sum(n_uses) AS n_uses"))
    )
