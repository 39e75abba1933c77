"""Daily feed aggregates, partitioned by week so that each load rewrites only the affected partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.cells import to_day
from gapledger.functions.figures import gross_columns, sum_columns
from gapledger.functions.periods import PERIOD_START
from gapledger.operators.corrections import (
    SERVER_DAY_SCHEMA,
    corrected_days,
    feed_days,
    restated,
)
from gapledger.operators.feeds import get_invalid_rows, usable_rows
from gapledger.sources.loads import (
    KEY_BITMAP_SCHEMA,
    filter_unprocessed_rows,
    build_key_bitmap,
)
from gapledger.spec import DAY, SERVER, Feed, build_columns_ddl
from gapledger.storage.location import Location
from gapledger.storage.stored_table import VersionedTable
from gapledger.storage.workspace import materialize

_CORRECTION_SCHEMA = f"correction_id BIGINT, {build_columns_ddl(SERVER.cells, 'STRING')}, issued_at TIMESTAMP_NTZ"
_INGESTED_LOG = "taken"


class FeedDaily:
    """Feed totals with one row per ID and day. Late-arriving data is merged regardless of its age.

    A load's `row_ord` values are committed atomically with its totals, so each row is processed exactly once.
    """

    def __init__(self, location: Location, feed: Feed):
        self._feed = feed
        self._table = VersionedTable(
            location,
            f"""{feed.id_column} STRING, {DAY} DATE, n_rows BIGINT, {build_columns_ddl(feed.counts, "DOUBLE")},
                months ARRAY<DATE>, last_received_at TIMESTAMP_NTZ""",
            partition=PERIOD_START["week"],
        )

    def new_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw feed rows that have not been ingested yet."""
        return _filter_new_rows(self._table, raw_df)

    def add_load(self, raw_df: DataFrame) -> None:
        """Aggregate unprocessed feed rows and merge them into the daily totals."""
        new_rows = self.new_rows(raw_df)
        month_expr = "trunc(date(received_at), 'month')"
        n_months = len(new_rows.selectExpr(month_expr).distinct().take(2))
        if n_months:
            # `collect_set` is much slower than summing, so avoid it in the common case of a single-month load.
            months_agg = (
                f"array(max({month_expr}))"
                if n_months == 1
                else f"flatten(collect_set(array({month_expr})))"
            )
            valid_rows = usable_rows(new_rows, self._feed)
            daily_totals = valid_rows.groupBy(self._feed.id_column, DAY).agg(
                F.expr("count(*) AS n_rows"),
                *sum_columns(self._feed.counts),
                F.expr(f"{months_agg} AS months"),
                F.expr("max(received_at) AS last_received_at"),
            )
            affected_dates = (
                new_rows.select(DAY)
                .distinct()
                .select(to_day(DAY, new_rows.schema[DAY].dataType).alias(DAY))
            )
            logs = {_INGESTED_LOG: build_key_bitmap(new_rows, "row_ord")}
            self._table.rewrite(
                partial(self._added, daily_totals),
                affected_dates,
                logs=logs,
                rebalance=False,
            )

    def read(self) -> DataFrame:
        """Return the daily totals with `n_loads`, the number of calendar months in which their rows arrived."""
        daily_totals = self._table.read().withColumn(
            "months", F.expr("bigint(size(months))")
        )
        return daily_totals.withColumnRenamed("months", "n_loads")

    def _added(self, new_totals: DataFrame, existing_totals: DataFrame) -> DataFrame:
        """Add new totals to existing ones. The join reuses the aggregation's shuffle, so each side shuffles once."""
        join_keys = [self._feed.id_column, DAY]
        count_cols = ["n_rows", *self._feed.counts]
        joined = existing_totals.alias("old").join(
            new_totals.alias("new"), join_keys, "full"
        )
        return joined.selectExpr(
            *join_keys,
            *(
                f"coalesce(old.{name} + new.{name}, old.{name}, new.{name}) AS {name}"
                for name in count_cols
            ),
            "coalesce(array_union(old.months, new.months), old.months, new.months) AS months",
            "greatest(old.last_received_at, CAST(new.last_received_at AS TIMESTAMP_NTZ)) AS last_received_at",
        )


class CorrectedServerDaily:
    """One row per server ID and day, holding the latest correction or, if there is none, the feed totals."""

    def __init__(self, location: Location):
        self._table = VersionedTable(
            location, SERVER_DAY_SCHEMA, partition=PERIOD_START["week"]
        )

    def add_feed_load(self, raw_df: DataFrame) -> None:
        """Ingest the raw feed rows whose `row_ord` is new, preserving existing corrections."""
        new_rows = _filter_new_rows(self._table, raw_df)
        if not new_rows.isEmpty():
            self._table.merge(
                feed_days(new_rows),
                restated,
                logs={_INGESTED_LOG: build_key_bitmap(new_rows, "row_ord")},
            )

    def replace_feed(self, raw_df: DataFrame) -> None:
        """Fully refresh the feed totals, preserving corrections. Use when rows have no `row_ord` to identify them."""

        def replace_feed_totals(existing_totals: DataFrame) -> DataFrame:
            corrected = existing_totals.where("correction_id IS NOT NULL").withColumn(
                "feed_impressions", F.expr("double(NULL)")
            )
            return restated(corrected.unionByName(feed_days(raw_df)))

        self._table.rewrite(replace_feed_totals)

    def apply_corrections(self, raw_df: DataFrame) -> None:
        """Upsert corrections, which may arrive out of order. Previously delivered corrections are skipped."""
        delivered_ids = self._table.log("delivered", "correction_id BIGINT")
        new_corrections = materialize(
            raw_df.distinct().join(delivered_ids, "correction_id", "anti")
        )
        logs = {
            "delivered": new_corrections.select("correction_id"),
            "set_aside": get_invalid_rows(new_corrections, SERVER),
        }
        if not new_corrections.isEmpty():
            self._table.merge(corrected_days(new_corrections), restated, logs=logs)

    def set_aside(self) -> DataFrame:
        """Return the corrections rejected for a missing ID or day, with the rejection reason."""
        return self._table.log("set_aside", f"{_CORRECTION_SCHEMA}, reason STRING")

    def read(self) -> DataFrame:
        origin_expr = """CASE WHEN correction_id IS NULL THEN 'feed'
                         WHEN feed_impressions IS NULL THEN 'inserted' ELSE 'replaced' END AS origin"""
        return (
            self._table.read()
            .selectExpr(
                "server_id",
                DAY,
                origin_expr,
                "correction_id",
                "n_corrections",
                "feed_impressions",
                *SERVER.counts,
            )
            .withColumns(gross_columns([SERVER]))
        )


def _filter_new_rows(table: VersionedTable, raw_df: DataFrame) -> DataFrame:
    return filter_unprocessed_rows(
        raw_df, "row_ord", table.log(_INGESTED_LOG, KEY_BITMAP_SCHEMA)
    )
