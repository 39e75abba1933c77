"""Compute the mapping's connected components: sets of IDs linked through shared rows.

Each mapping row is first contracted to its group. A consistent mapping has no edges left after that,
so only conflicting mappings enter the iterative step. That step uses the alternating large-star and
small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose number
of iterations grows logarithmically with path length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.operators.feeds import union_lead_metrics
from gapledger.operators.mapping import explode_mapping_ids
from gapledger.operators.skew import salted_join
from gapledger.spec import FEEDS, FEEDS_BOTTOM_UP, LEADS, Feed, get_gaps_for_metrics
from gapledger.storage.workspace import materialize


def id_components(mapping_df: DataFrame) -> DataFrame:
    """Return one row per mapped ID, with its component's ID (the component's minimum `row_ord`) and size."""
    ids_df = materialize(_ids_with_roots(mapping_df))
    sizes_df = ids_df.groupBy("root").agg(
        F.expr("min(row_ord) AS component_id"),
        F.expr("count(*) AS n_ids"),
        F.expr("count_if(id_level = 'server') AS n_servers"),
    )
    return salted_join(ids_df, sizes_df, ["root"]).select(
        "id_level", "mapped_id", "component_id", "n_ids", "n_servers"
    )


def component_totals(
    mapping_df: DataFrame, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return the lead metric totals and gaps for each component, counting each ID once."""
    totals_df = (
        union_lead_metrics(feeds)
        .groupBy("feed", F.col("feed_id").alias("mapped_id"))
        .agg(F.expr("sum(lead) AS lead"))
    )
    return (
        _ids_with_roots(mapping_df)
        .join(totals_df, ["feed", "mapped_id"], "left")
        .groupBy("root")
        .agg(
            F.expr("min(row_ord) AS component_id"),
            *(
                F.expr(f"count_if(feed = '{feed.name}') AS n_{feed.level}s")
                for feed in FEEDS_BOTTOM_UP
            ),
            *(
                F.expr(
                    f"sum(if(feed = '{feed.name}', coalesce(lead, 0), NULL)) AS {feed.lead}"
                )
                for feed in FEEDS
            ),
        )
        .drop("root")
        .withColumns(gap_columns(get_gaps_for_metrics(LEADS), rounded=True))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Link every non-root node to its component's root, which is the minimum node.

    Each input edge must point from a `node` to a smaller `parent`.
    """
    edges_df = materialize(_compress_paths(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _compress_paths(_small_star(materialize(_large_star(edges_df))))
        )
    return edges_df


def _ids_with_roots(mapping_df: DataFrame) -> DataFrame:
    """Return each mapped ID with its first `row_ord` and the `root` of its component."""
    exploded_df = explode_mapping_ids(mapping_df).selectExpr(
        "feed",
        "id_level",
        "mapped_id",
        "row_ord",
        "concat(group_level, ',', group_key) AS node",
    )
    ids_df = materialize(
        exploded_df.groupBy("feed", "id_level", "mapped_id").agg(
            F.expr("min(row_ord) AS row_ord"),
            F.expr("min(node) AS node"),
            F.expr("min(node) < max(node) AS shared"),
        )
    )
    shared_ids_df = ids_df.where("shared").selectExpr(
        "feed", "mapped_id", "node AS parent"
    )
    edges_df = salted_join(exploded_df, shared_ids_df, ["feed", "mapped_id"]).where(
        "node <> parent"
    )
    roots_df = connected_components(edges_df.select("node", "parent").distinct())
    return salted_join(ids_df, roots_df, ["node"], "left").selectExpr(
        "feed", "id_level", "mapped_id", "row_ord", "coalesce(parent, node) AS root"
    )


def _lowest_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _lowest_parents(edges_df).withColumnRenamed("node", "parent")
    return salted_join(edges_df, grandparents_df, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all of its other parents to its minimum parent."""
    joined_df = salted_join(edges_df, _lowest_parents(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one incident edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(has_parent) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Compress paths within each Arrow batch using union-find, which saves iterations without a shuffle."""

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            parents.clear()
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, edge))
                parents[max_root] = min_root
            nodes = [node for node, parent in parents.items() if parent != node]
            yield pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=batch.schema
            )

    return edges_df.mapInArrow(compress_batches, edges_df.schema)
