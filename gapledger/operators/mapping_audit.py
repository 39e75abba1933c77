"""Audit the mapping against the feeds for unmapped IDs, double counting and IDs with no delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.figures import zero_filled_columns
from gapledger.functions.labels import id_count, id_list
from gapledger.operators.feeds import union_lead_metrics, summed
from gapledger.operators.frames import union_by_name
from gapledger.operators.hierarchy import POOL, Hierarchy
from gapledger.operators.mapping import get_distinct_links, explode_mapping_ids
from gapledger.operators.skew import salted_join
from gapledger.spec import BUYER, DAY, STUDIO, Feed
from gapledger.storage.workspace import stored

FEED_ID_COLUMNS = ["feed", "feed_id"]

# A pool is "wide" if many slices reference it.
_IS_WIDE_POOL = "(n_slices > 4)"


def get_mapped_ids(mapping: DataFrame) -> DataFrame:
    """Return the distinct mapped IDs as `feed` and `feed_id`."""
    return (
        explode_mapping_ids(mapping)
        .selectExpr("feed", "mapped_id AS feed_id")
        .distinct()
    )


def find_unmapped_ids(mapping: DataFrame, feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return IDs that have usable feed rows but are missing from that feed's ID column in the mapping."""
    return (
        union_lead_metrics(feeds)
        .groupBy(*FEED_ID_COLUMNS, DAY)
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(lead) AS lead"))
        .unionByName(
            get_mapped_ids(mapping).withColumn("mapped", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(FEED_ID_COLUMNS)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_days"),
            F.expr(f"min({DAY}) AS first_date"),
            F.expr(f"max({DAY}) AS last_date"),
            F.expr("sum(lead) AS lead_sum"),
            F.expr("count(mapped) > 0 AS mapped"),
        )
        .where("NOT mapped")
        .drop("mapped")
    )


def find_unmatched_ids(
    mapping: DataFrame, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return IDs found on only one side: `mapped` IDs with no usable feed row, and unmapped IDs with a `lead_sum`."""
    mapped = explode_mapping_ids(mapping).selectExpr(
        "feed", "mapped_id AS feed_id", "true AS mapped"
    )
    return (
        union_by_name(
            [union_lead_metrics(feeds).select(*FEED_ID_COLUMNS, "lead"), mapped]
        )
        .groupBy(FEED_ID_COLUMNS)
        .agg(F.expr("count(mapped) > 0 AS mapped"), F.expr("sum(lead) AS lead_sum"))
        .where("NOT mapped OR lead_sum IS NULL")
    )


def find_unreported_ids(
    mapping: DataFrame, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return mapped IDs with no usable feed row, flagging those that share a mapping row with an active ID."""
    activity = (
        union_lead_metrics(feeds, usable_only=False)
        .groupBy(FEED_ID_COLUMNS)
        .agg(
            F.expr(f"count({DAY}) > 0 AS active"),
            F.expr(f"count_if({DAY} IS NULL) AS n_undated_rows"),
        )
    )
    exploded = explode_mapping_ids(mapping).selectExpr(
        "row_ord", "feed", "mapped_id AS feed_id"
    )
    return (
        salted_join(exploded, activity, ["feed", "feed_id"], "left")
        .fillna({"active": False, "n_undated_rows": 0})
        .withColumn(
            "row_active", F.bool_or("active").over(Window.partitionBy("row_ord"))
        )
        .where("NOT active")
        .groupBy(FEED_ID_COLUMNS)
        .agg(
            F.expr("min(row_ord) AS first_row_ord"),
            F.expr("count(*) AS n_mapping_rows"),
            F.expr("max(n_undated_rows) AS n_undated_rows"),
            F.expr("bool_or(row_active) AS partner_active"),
        )
    )


def find_shared_placements(
    mapping: DataFrame, buyer: DataFrame, studio: DataFrame
) -> DataFrame:
    """Return studio IDs mapped to multiple server IDs, with the volume attributed to each of those servers."""
    shared_placements = (
        get_distinct_links(mapping, "studio_id", "server_id")
        .groupBy("studio_id")
        .agg(id_list("server_id").alias("server_ids"))
        .select("studio_id", id_count("server_ids").alias("n_servers"), "server_ids")
        .where("n_servers > 1")
    )
    studio_creatives = get_distinct_links(mapping, "studio_id", "creative_id")
    buyer_totals = (
        salted_join(
            studio_creatives, summed(buyer, BUYER, by=()), ["creative_id"], "left"
        )
        .groupBy("studio_id")
        .agg(
            F.expr("count(*) AS n_creatives"),
            F.expr("sum(buyer_requested) AS buyer_requested"),
        )
    )
    studio_totals = summed(studio, STUDIO, by=()).select("studio_id", "studio_loaded")
    return (
        shared_placements.join(buyer_totals, "studio_id", "left")
        .join(studio_totals, "studio_id", "left")
        .withColumns(
            zero_filled_columns(["n_creatives", "buyer_requested", "studio_loaded"])
        )
    )


def count_pool_usage(hierarchy: Hierarchy) -> DataFrame:
    """Return one row per creative and pool, with `n_slices`, the number of slices that include the pool's metrics."""
    slice_counts = (
        hierarchy.slices.where("buyer_block")
        .groupBy(*POOL)
        .agg(F.expr("count(*) AS n_slices"))
    )
    return hierarchy.join(
        hierarchy.pools, slice_counts, "pool_id", also_on=["pool_level"]
    )


def miscounted_creatives(hierarchy: Hierarchy, buyer: DataFrame) -> DataFrame:
    """Return mapped creatives counted in zero or multiple slices, with the under- or overcounted volume."""
    hierarchy = hierarchy.stored_for_routing()
    pool_usage = count_pool_usage(hierarchy)
    zero_counts = get_distinct_links(hierarchy.mapping, "creative_id").withColumn(
        "n_slices", F.lit(0)
    )
    hash_exprs = (
        f"bit_xor(if({_IS_WIDE_POOL}, xxhash64({seed}, pool_level, pool_id), 0))"
        for seed in range(2)
    )
    miscounted = stored(
        union_by_name([pool_usage, zero_counts])
        .groupBy("creative_id")
        .agg(
            F.expr("sum(n_slices) AS n_slices"),
            F.expr("max(struct(n_slices, pool_level, pool_id)) AS widest"),
            F.expr(f"array({', '.join(hash_exprs)}) AS wide_set"),
        )
        .where("n_slices <> 1")
    )
    return (
        miscounted.join(
            _count_additional_groups(hierarchy, pool_usage, miscounted),
            "creative_id",
            "left",
        )
        .join(summed(buyer, BUYER, by=()), "creative_id", "left")
        .withColumns(zero_filled_columns(["n_further", "buyer_requested"]))
        .selectExpr(
            "creative_id",
            "if(n_slices = 0, 'left_out', 'counted_again') AS fault",
            "n_slices",
            "widest.n_slices + n_further AS n_groups",
            "buyer_requested",
            "buyer_requested * (n_slices - 1) + 0D AS excess_requested",
        )
    )


def _count_additional_groups(
    hierarchy: Hierarchy, pool_usage: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Count each creative's groups that are not covered by its `widest` (most referenced) pool.

    A pool's slices all belong to different groups, so a count is enough for the widest pool. The groups of other
    wide pools are enumerated once per `wide_set`, a 128-bit hash of a creative's wide pools. Only narrow pools
    are expanded per creative, which avoids a cross product of servers and creatives for shared placements.
    """
    group_key = hierarchy.group_key
    slices = hierarchy.slices.where("buyer_block").select(*POOL, *group_key)
    other_pools = hierarchy.join(
        pool_usage, creatives.select("creative_id", "widest", "wide_set"), "creative_id"
    )
    other_pools = stored(
        other_pools.where(
            "pool_level <> widest.pool_level OR pool_id <> widest.pool_id"
        )
    )

    def find_additional_groups(pools: DataFrame, *key_columns: str) -> DataFrame:
        pool_groups = hierarchy.join_by_pool(
            pools.select(*key_columns, "widest", *POOL).distinct(), slices
        )
        pool_groups = pool_groups.select(
            *key_columns, "widest.pool_level", "widest.pool_id", *group_key
        )
        return (
            pool_groups.join(slices, slices.columns, "anti")
            .select(*key_columns, *group_key)
            .distinct()
        )

    wide_groups = stored(
        find_additional_groups(other_pools.where(_IS_WIDE_POOL), "wide_set")
    )
    narrow_groups = find_additional_groups(
        other_pools.where(f"NOT {_IS_WIDE_POOL}"), "creative_id", "wide_set"
    )
    narrow_groups = salted_join(
        stored(narrow_groups), wide_groups, wide_groups.columns, "anti"
    ).selectExpr("creative_id", "1L AS count")
    wide_counts = salted_join(
        creatives, wide_groups.groupBy("wide_set").count(), ["wide_set"]
    )
    return (
        union_by_name([narrow_groups, wide_counts])
        .groupBy("creative_id")
        .agg(F.expr("sum(count) AS n_further"))
    )
