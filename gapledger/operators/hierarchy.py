"""Resolve the mapping into groups, their slices and the creatives attributed to each.

A *group* is one report, keyed by the highest-level ID of a mapping row. A *slice* is one daily series in it:
a server group has one per studio placement, and every other group has exactly one.

A slice references its creatives through a *pool*: all creatives of one studio ID, of one server ID, or a
single creative. A studio placement that is incorrectly mapped to many servers is therefore aggregated once
and joined to each of them, so the cost scales with servers plus creatives rather than their product.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.labels import id_count, id_list
from gapledger.operators.frames import with_computed_once
from gapledger.operators.mapping import (
    FIRST_ROW_SQL,
    clean_mapping,
    explode_mapping_ids,
)
from gapledger.operators.skew import (
    HotKeys,
    salted_join,
    profile_size_and_skew,
    materialize_and_check_broadcast,
)
from gapledger.spec import BLOCKS, FEEDS, GROUP_COLUMNS, Feed
from gapledger.storage.workspace import run_concurrently, stored

POOL = ("pool_level", "pool_id")

# Maximum factor by which a mapping grows in size when exploded to one row per ID, including the added ID.
_MENTIONS_GROWTH = 6

# Predicate for groups that have one slice per studio placement.
_SLICED = "(group_level = 'server' AND studio_block)"


@dataclass(frozen=True)
class Hierarchy:
    """The structure of one reconciliation, or of several distinguished by the `scope` columns.

    Attributes:
        mapping: The cleaned mapping rows.
        groups: One row per group, with its server ID and its block flags.
        slices: One row per slice, with its group's columns, its studio ID, its pool and `first_slice`,
            which is true for one slice of each group.
        pools: One row per creative in each pool referenced by a slice.
        creative_lists: The list of creatives mapped to each ID, at every level.
        scope: Columns that separate independent reconciliations, such as a workbook ID.
        small: Whether the mapping, exploded to one row per ID, was measured as small enough to broadcast.
            None of the tables above is larger than the exploded mapping.
        hot_ids: The skewed IDs of a mapping that is too large to broadcast.
    """

    mapping: DataFrame
    groups: DataFrame
    slices: DataFrame
    pools: DataFrame
    creative_lists: DataFrame
    scope: tuple[str, ...]
    small: bool
    hot_ids: HotKeys

    @classmethod
    def of(
        cls, raw_mapping: DataFrame, supplied_feeds: Iterable[Feed] = FEEDS
    ) -> Hierarchy:
        """Clean and materialize a raw mapping, then build its hierarchy for the supplied feeds."""
        mapping, is_small = materialize_and_check_broadcast(
            clean_mapping(raw_mapping), _MENTIONS_GROWTH
        )
        return cls.resolve(
            with_feed_availability(mapping, supplied_feeds), known_small=is_small
        )

    @classmethod
    def resolve(
        cls, mapping: DataFrame, scope: Sequence[str] = (), *, known_small: bool = False
    ) -> Hierarchy:
        """Build the hierarchy from cleaned mapping rows that have the `supplied` flags of the three feeds.

        Unless `known_small` is set, the mapping is profiled eagerly to choose a join strategy. The rest is lazy.
        """
        exploded = explode_mapping_ids(mapping)
        is_small, hot_ids = (
            (True, HotKeys({}))
            if known_small
            else profile_size_and_skew(exploded, [*scope, "mapped_id"])
        )
        groups = _build_groups(exploded, scope)
        creatives = _group_creatives_by_id(exploded, scope)
        join_groups = partial(
            hot_ids.join, few=groups, key=[*scope, "group_key"], also_on=["group_level"]
        )
        return cls(
            mapping=mapping,
            groups=groups,
            slices=_build_slices(
                join_groups(_candidate_placements(mapping, scope)), scope
            ),
            pools=_build_pools(join_groups(creatives, how="left"), scope),
            creative_lists=creatives.groupBy(*scope, *GROUP_COLUMNS).agg(
                id_list("creative_id").alias("creative_ids")
            ),
            scope=tuple(scope),
            small=is_small,
            hot_ids=hot_ids,
        )

    @property
    def group_key(self) -> list[str]:
        return [*self.scope, *GROUP_COLUMNS]

    @property
    def group_columns(self) -> list[str]:
        return [*self.group_key, "server_id", *BLOCKS]

    @property
    def slice_columns(self) -> list[str]:
        return [*self.group_columns, "studio_id", *POOL]

    def stored_for_routing(self) -> Hierarchy:
        """Materialize the slices and pools for jobs that read them repeatedly."""
        return self._stored("slices", "pools")

    def stored_for_reports(self, list_creatives: bool = True) -> Hierarchy:
        """Materialize the dimension tables that reports need. This can run while the feeds are being read."""
        return (
            self._stored("groups", "creative_lists")
            if list_creatives
            else self._stored("groups")
        )

    def join(
        self,
        many: DataFrame,
        few: DataFrame,
        id_column: str,
        *,
        also_on: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join on the scope and a mapped ID column, salting hot keys. `few` is the side with few rows per ID."""
        return self.hot_ids.join(
            many, few, [*self.scope, id_column], also_on=also_on, how=how
        )

    def join_by_pool(
        self, pool_refs: DataFrame, pool_data: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join each pool's data to the rows that reference the pool.

        A pool's data can be as large as its ID's mapping rows, and reusing a hot ID's salt buckets would replicate
        it once per few thousand rows. Bucket counts are derived from `pool_refs` instead, so only heavily
        referenced pools are replicated, and no more than necessary.
        """
        join_keys = [*self.scope, *POOL]
        return (
            salted_join(pool_refs, pool_data, join_keys, how)
            if self.hot_ids.lanes
            else pool_refs.join(pool_data, join_keys, how)
        )

    def route(
        self,
        bridge: DataFrame,
        metrics: DataFrame,
        id_column: str,
        *,
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join metrics to a bridge table that has a few rows per mapping row.

        The bridge is broadcast if the mapping is small. Otherwise a shuffle hash join avoids sorting the metrics.
        """
        bridge = F.broadcast(bridge) if self.small else bridge
        join_keys = [*self.scope, id_column]
        return self.hot_ids.join(
            bridge, metrics, join_keys, also_on=also_on, hashed=not self.small
        )

    def members(self) -> DataFrame:
        """Return one row per slice and creative. A slice without creatives gets one row with a null `creative_id`."""
        members = self.join_by_pool(self.slices, self.pools, "left")
        return members.select(*self.group_key, "studio_id", "creative_id", "server_id")

    def directory(self) -> DataFrame:
        """Return one row per group with its lists of studio IDs and creative IDs."""
        groups = self.slices.groupBy(*self.group_key, "server_id").agg(
            id_list("studio_id").alias("studio_ids")
        )
        return self.with_group_creative_ids(groups).withColumns(
            {
                "n_slices": F.greatest(id_count("studio_ids"), F.lit(1)),
                "n_creatives": id_count("creative_ids"),
            }
        )

    def with_group_creative_ids(self, groups: DataFrame) -> DataFrame:
        """Add `creative_ids`, the creatives mapped to the group key, to a table with one row per group."""
        return groups.join(self.creative_lists, self.group_key, "left")

    def with_slice_creative_ids(self, slices: DataFrame) -> DataFrame:
        """Add `creative_ids`, the creatives in the slice's pool, to a table with one row per slice."""
        pool_creatives = self.creative_lists.withColumnsRenamed(
            dict(zip(GROUP_COLUMNS, POOL))
        )
        return self.join_by_pool(slices, pool_creatives, "left")

    def _stored(self, *tables: str) -> Hierarchy:
        steps = (partial(stored, getattr(self, table)) for table in tables)
        return replace(
            self,
            **dict(zip(tables, run_concurrently(self.mapping.sparkSession, *steps))),
        )


def with_feed_availability(
    mapping: DataFrame, supplied_feeds: Iterable[Feed]
) -> DataFrame:
    """Add one flag column per feed, indicating whether it was supplied to the reconciliation."""
    supplied_feeds = set(supplied_feeds)
    return mapping.selectExpr(
        "*", *(f"{feed in supplied_feeds} AS {feed.supplied}" for feed in FEEDS)
    )


def _build_groups(exploded: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build one row per group. Studio and creative groups inherit their parents from their key's first row."""
    id_stats = exploded.groupBy(
        *scope, *(feed.supplied for feed in FEEDS), "id_level", "mapped_id"
    ).agg(
        F.expr("bool_or(id_level = group_level) AS names_group"),
        F.expr("bool_or(creative_id IS NOT NULL) AS any_creative"),
        F.expr("min(studio_id) AS lowest_studio_id"),
        F.expr(f"{FIRST_ROW_SQL} AS first_row"),
    )
    has_studio = (
        "if(id_level = 'server', lowest_studio_id, first_row.studio_id) IS NOT NULL"
    )
    columns = {
        "group_level": "id_level",
        "group_key": "mapped_id",
        "server_id": "first_row.server_id",
        "studio_id": "if(id_level = 'server', NULL, first_row.studio_id)",
        "lowest_studio_id": "lowest_studio_id",
        "buyer_block": "buyer_supplied AND any_creative",
        "server_block": "server_supplied AND first_row.server_id IS NOT NULL",
        "studio_block": f"studio_supplied AND {has_studio}",
    }
    groups = with_computed_once(
        id_stats.where("names_group"),
        {name: F.expr(sql) for name, sql in columns.items()},
    )
    return groups.selectExpr(*scope, *columns)


def _candidate_placements(mapping: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the distinct studio placements each group could be sliced by, with a null for rows that have none."""
    placement_sql = "if(group_level = 'server' AND studio_supplied, studio_id, NULL) AS placement_id"
    return mapping.selectExpr(*scope, *GROUP_COLUMNS, placement_sql).distinct()


def _build_slices(placements: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build one row per slice. Sliced groups use each placement's studio pool; other groups use their own pool."""
    return placements.where(f"placement_id IS NOT NULL OR NOT {_SLICED}").selectExpr(
        *scope,
        *GROUP_COLUMNS,
        "server_id",
        *BLOCKS,
        "coalesce(placement_id, studio_id) AS studio_id",
        "if(placement_id IS NULL, group_level, 'studio') AS pool_level",
        "coalesce(placement_id, group_key) AS pool_id",
        "coalesce(placement_id = lowest_studio_id, true) AS first_slice",
    )


def _group_creatives_by_id(exploded: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return distinct (ID, creative) pairs at every level, with the ID as group key. Empty without a buyer feed."""
    return (
        exploded.where("creative_id IS NOT NULL AND buyer_supplied")
        .selectExpr(
            *scope, "id_level AS group_level", "mapped_id AS group_key", "creative_id"
        )
        .distinct()
    )


def _build_pools(creatives: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build a pool of creatives for every studio ID and every unsliced group."""
    is_group = "studio_block IS NOT NULL"
    return creatives.where(
        f"group_level = 'studio' OR ({is_group} AND NOT {_SLICED})"
    ).selectExpr(
        *scope, "group_level AS pool_level", "group_key AS pool_id", "creative_id"
    )
