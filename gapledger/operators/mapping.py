"""Clean the mapping and derive the tables that depend only on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.cells import to_id
from gapledger.functions.labels import id_count, id_list
from gapledger.operators.frames import with_computed_once
from gapledger.spec import FEEDS, ID_COLUMNS

# Aggregate expression for the position and parent IDs of an ID's first mapping row.
FIRST_ROW_SQL = "min(struct(row_ord, server_id, studio_id))"


def with_clean_ids(raw_mapping: DataFrame) -> DataFrame:
    """Normalize the three raw ID columns, leaving other columns unchanged."""
    return with_computed_once(
        raw_mapping,
        {name: to_id(name, raw_mapping.schema[name].dataType) for name in ID_COLUMNS},
    )


def with_group(mapping: DataFrame) -> DataFrame:
    """Add the group level and key from each row's highest-level ID, and drop rows without any ID."""
    return mapping.selectExpr(
        "*",
        """CASE WHEN server_id IS NOT NULL THEN 'server'
                WHEN studio_id IS NOT NULL THEN 'studio' ELSE 'creative' END AS group_level""",
        "coalesce(server_id, studio_id, creative_id) AS group_key",
    ).where("group_key IS NOT NULL")


def clean_mapping(raw_mapping: DataFrame) -> DataFrame:
    """Normalize IDs, add the group columns and drop rows without any ID. Duplicate rows are kept."""
    return with_group(with_clean_ids(raw_mapping))


def explode_mapping_ids(mapping: DataFrame) -> DataFrame:
    """Explode each mapping row to one row per non-null ID, adding `mapped_id`, `id_level` and its source `feed`."""
    id_structs = ", ".join(
        f"struct('{feed.name}' AS feed, '{feed.level}' AS id_level, {feed.id_column} AS mapped_id)"
        for feed in FEEDS
    )
    return mapping.selectExpr("*", f"inline(array({id_structs}))").where(
        "mapped_id IS NOT NULL"
    )


def get_distinct_links(mapping: DataFrame, *id_columns: str) -> DataFrame:
    """Return the distinct combinations of `id_columns` in which no ID is null."""
    return mapping.select(*id_columns).dropna().distinct()


def find_parent_conflicts(mapping: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return creatives mapped to multiple studio IDs or server IDs. A null parent counts as a distinct value."""
    return (
        mapping.where("creative_id IS NOT NULL")
        .groupBy(*scope, "creative_id")
        .agg(
            F.expr("count(DISTINCT coalesce(studio_id, '')) AS n_studio_ids"),
            F.expr("count(DISTINCT coalesce(server_id, '')) AS n_server_ids"),
        )
        .where("n_studio_ids > 1 OR n_server_ids > 1")
    )


def get_first_parents(mapping: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each creative and studio ID with the parent IDs from its first row, even if they are null."""
    return (
        explode_mapping_ids(mapping)
        .where("id_level <> 'server'")
        .groupBy(*scope, "id_level", "mapped_id")
        .agg(F.expr(f"{FIRST_ROW_SQL} AS first_row"))
        .selectExpr(
            *scope,
            "id_level AS child_level",
            "mapped_id AS child_id",
            "first_row.row_ord",
            "if(id_level = 'creative', first_row.studio_id, NULL) AS studio_id",
            "first_row.server_id",
        )
    )


def collect_children(mapping: DataFrame) -> DataFrame:
    """Collect child IDs per link kind and parent, using only rows on which the parent itself appears."""
    links = mapping.selectExpr(
        """stack(3, 'server_studios', server_id, studio_id,
                    'server_creatives', server_id, creative_id,
                    'studio_creatives', studio_id, creative_id) AS (link_kind, parent_id, child_id)"""
    )
    return (
        links.where("parent_id IS NOT NULL")
        .groupBy("link_kind", "parent_id")
        .agg(id_list("child_id").alias("child_ids"))
        .select(
            "link_kind",
            "parent_id",
            id_count("child_ids").alias("n_children"),
            "child_ids",
        )
    )
