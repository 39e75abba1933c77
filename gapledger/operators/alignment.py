"""Roll up feed metrics through the hierarchy and align them in one wide table.

The feeds are aligned with a union and a single aggregation instead of outer joins on date:

1. Each feed is pre-aggregated by ID and day, which removes any skew in its rows.
2. Buyer sums are rolled up from creatives to pools. Each pool, server ID and studio ID now identifies a *series*.
3. A single join maps each series to its slices or groups, and a single aggregation computes the totals.

The number of Spark jobs does not depend on the number of groups, and metrics that the caller does not
select are never read or parsed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import sum_columns
from gapledger.operators.feeds import summed
from gapledger.operators.frames import union_by_name
from gapledger.operators.hierarchy import POOL, Hierarchy
from gapledger.sources.tables import Inputs
from gapledger.spec import BUYER, COUNTS, DAY, FEEDS, SERVER, Feed
from gapledger.storage.workspace import run_concurrently

_SERVER_DEDUP_CONDITION = "feed <> 'server' OR first_slice"


@dataclass(frozen=True)
class Alignment:
    """Rolls up per-ID feed aggregates to the slices or groups of a hierarchy.

    Every result contains the slice or group columns, the `by` columns, a `reported` flag per feed and
    all metrics. A metric is 0 if its feed has no rows and null if the group lacks the feed's metric block.

    Attributes:
        id_sums: For each feed, the counts aggregated by scope, ID and `by`. A supplied feed that
            a job does not need may be omitted, in which case it is treated as having no rows.
        by: The time grouping columns: the day, or empty for totals.
    """

    hierarchy: Hierarchy
    id_sums: Mapping[Feed, DataFrame]
    by: tuple[str, ...] = (DAY,)

    @classmethod
    def of(
        cls,
        hierarchy: Hierarchy,
        raw_feeds: Mapping[Feed, DataFrame],
        by: Sequence[str] = (DAY,),
    ) -> Alignment:
        """Build an alignment from raw feed rows."""
        id_sums = {
            feed: summed(raw_df, feed, [*hierarchy.scope, *by])
            for feed, raw_df in raw_feeds.items()
        }
        return cls(hierarchy, id_sums, tuple(by))

    @classmethod
    def of_inputs(
        cls, inputs: Inputs, by: Sequence[str] = (DAY,), *, skip: Collection[Feed] = ()
    ) -> Alignment:
        """Build an alignment from a raw mapping and its feeds.

        Feeds in `skip` still affect the slices but are not read. The feeds' query plans are built
        concurrently with cleaning the mapping.
        """
        feeds = [feed for feed in inputs.feeds if feed not in skip]
        hierarchy, *id_sums = run_concurrently(
            inputs.mapping.sparkSession,
            partial(Hierarchy.of, inputs.mapping, inputs.feeds),
            *(partial(summed, inputs.feeds[feed], feed, by) for feed in feeds),
        )
        return cls(hierarchy, dict(zip(feeds, id_sums)), tuple(by))

    @classmethod
    def of_leads(
        cls, hierarchy: Hierarchy, lead_sums_df: DataFrame, by: Sequence[str] = (DAY,)
    ) -> Alignment:
        """Build an alignment from one table of `feed`, `feed_id` and `lead`. All other counts are 0."""
        id_sums = {
            feed: lead_sums_df.where(f"feed = '{feed.name}'").withColumnsRenamed(
                {"feed_id": feed.id_column, "lead": feed.lead}
            )
            for feed in FEEDS
        }
        return cls(hierarchy, id_sums, tuple(by))

    def with_sums(self, feed: Feed, id_sums_df: DataFrame) -> Alignment:
        """Return a copy of this alignment with one feed's aggregates replaced."""
        return replace(self, id_sums={**self.id_sums, feed: id_sums_df})

    def per_slice(self) -> DataFrame:
        """Return one row per slice and day reported by any feed. Every slice gets the full server metrics.

        This fan-out can multiply a few server rows by a large number of slices. A broadcast join has no shuffle
        to distribute them, so they are repartitioned first. After the join, each slice and day has at most one
        row per feed, so map-side aggregation would not help. The rows are partitioned by slice so that each
        slice's days are stored together.
        """
        alignment = self
        server_df = self.id_sums.get(SERVER)
        if server_df is not None and (
            self.hierarchy.small or self.hierarchy.hot_ids.lanes
        ):
            num_partitions = server_df.sparkSession.sparkContext.defaultParallelism
            alignment = self.with_sums(
                SERVER,
                server_df.repartition(num_partitions, SERVER.id_column, *self.by),
            )
        routed_df = alignment._routed(self._routes())
        return self._summed(
            routed_df.repartition(*self.hierarchy.group_key, "pool_id"),
            self.hierarchy.slice_columns,
        )

    def per_group(self) -> DataFrame:
        """Return one row per group and day reported by any feed, counting the server metrics once."""
        return self._summed(
            self._routed(self._routes().where(_SERVER_DEDUP_CONDITION)),
            self.hierarchy.group_columns,
        )

    def all_group_totals(self) -> DataFrame:
        """Return one row per group, including groups without data. Requires `by` to be empty."""
        return fill_missing_groups(self.hierarchy, self.per_group())

    def per_group_with_slice_counts(self) -> DataFrame:
        """Like `per_group`, but add `n_slices`, the number of the group's slices with data on that day.

        A day reported by the server applies to all slices, so they are counted without expanding to a row each.
        """
        hierarchy = self.hierarchy
        slice_counts_df = hierarchy.slices.groupBy(hierarchy.group_key).agg(
            F.expr("count(*) AS n_all")
        )
        slices_df = hierarchy.join(
            hierarchy.slices, slice_counts_df, "group_key", also_on=["group_level"]
        )
        routed_df = self._routed(self._routes(slices_df).where(_SERVER_DEDUP_CONDITION))
        return (
            self._summed(routed_df, [*hierarchy.group_columns, "n_all", "pool_id"])
            .groupBy(*hierarchy.group_columns, "n_all", *self.by)
            .agg(F.expr("count(*) AS n_active"), *sum_aligned_counts())
            .withColumn("n_slices", F.expr("if(server_reported, n_all, n_active)"))
            .drop("n_all", "n_active")
        )

    def _routes(self, slices_df: DataFrame | None = None) -> DataFrame:
        """Explode each slice into one row per feed, with the join key of its series in that feed."""
        key_structs = ", ".join(
            f"struct({', '.join(_series_key(feed))})" for feed in FEEDS
        )
        return (self.hierarchy.slices if slices_df is None else slices_df).selectExpr(
            "*", f"inline(array({key_structs}))"
        )

    def _series(self, feed: Feed) -> DataFrame:
        df = self.id_sums[feed]
        common_columns = [*self.hierarchy.scope, *self.by]
        count_columns = _present_count_columns(df)
        if feed == BUYER:
            pooled_df = self.hierarchy.route(self.hierarchy.pools, df, feed.id_column)
            df = pooled_df.groupBy(*common_columns, *POOL).agg(
                *sum_columns(count_columns)
            )
        return df.selectExpr(*common_columns, *_series_key(feed), *count_columns)

    def _routed(self, routes_df: DataFrame) -> DataFrame:
        if not self.id_sums:
            return routes_df.where("false").selectExpr("*", f"date(NULL) AS {DAY}")
        series_df = union_by_name(self._series(feed) for feed in self.id_sums)
        return self.hierarchy.route(
            routes_df, series_df, "series_id", also_on=["feed", "series_level"]
        )

    def _summed(self, routed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        aligned_df = routed_df.groupBy(*columns, *self.by).agg(
            *(
                F.expr(f"bool_or(feed = '{feed.name}') AS {feed.reported}")
                for feed in FEEDS
            ),
            *sum_columns(_present_count_columns(routed_df)),
        )
        return _finalise_counts(aligned_df, [*columns, *self.by])


def sum_aligned_counts(*, across_slices: bool = False) -> list[Column]:
    """Return aggregate expressions that sum aligned rows.

    All slices of a group repeat the same server metrics, so set `across_slices` to count them only once.
    """
    agg_exprs = [
        F.expr(f"bool_or({feed.reported}) AS {feed.reported}") for feed in FEEDS
    ]
    for feed in FEEDS:
        agg_func = "max" if across_slices and feed == SERVER else "sum"
        agg_exprs += [
            F.expr(f"{agg_func}({metric}) AS {metric}") for metric in feed.metrics
        ]
    return agg_exprs


def fill_missing_groups(hierarchy: Hierarchy, totals_df: DataFrame) -> DataFrame:
    """Add groups without data to the totals, zero-filling the metric blocks that apply to them."""
    metrics_df = totals_df.selectExpr(
        *hierarchy.group_key,
        *(name for feed in FEEDS for name in (feed.reported, *feed.counts)),
    )
    return _finalise_counts(
        hierarchy.groups.join(metrics_df, hierarchy.group_key, "left"),
        hierarchy.group_columns,
    )


def _present_count_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column in COUNTS]


def _series_key(feed: Feed) -> list[str]:
    level, series_id = POOL if feed == BUYER else (f"'{feed.level}'", feed.id_column)
    return [
        f"'{feed.name}' AS feed",
        f"{level} AS series_level",
        f"{series_id} AS series_id",
    ]


def _finalise_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero-fill missing counts, add the gross counts and set the metric blocks that a group lacks to null."""
    existing_columns = set(df.columns)
    select_exprs = [
        f"coalesce({feed.reported}, false) AS {feed.reported}" for feed in FEEDS
    ]
    for feed in FEEDS:
        for metric in feed.metrics:
            source_columns = feed.gross_counts.get(metric, (metric,))
            sum_expr = " + ".join(
                f"coalesce({name}, 0D)" if name in existing_columns else "0D"
                for name in source_columns
            )
            select_exprs.append(f"if({feed.block}, {sum_expr}, NULL) AS {metric}")
    return df.selectExpr(*columns, *select_exprs)
