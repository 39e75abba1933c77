"""Daily totals of a feed, with resent rows deduplicated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import sum_columns
from gapledger.functions.periods import PERIOD_START
from gapledger.operators.feeds import summed
from gapledger.spec import DAY, Feed, build_columns_ddl
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load, VersionedTable
from gapledger.streaming.base import StreamJob, build_feed_schema


class DedupedDailyStream(StreamJob):
    """Deduplicates a feed and maintains its daily totals.

    Duplicates can arrive arbitrarily late, so the state keeps every distinct row indefinitely. It outgrows
    the heap and is therefore stored in RocksDB.
    """

    session_defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, folder: Location, feed: Feed):
        super().__init__(folder)
        self.schemas = {feed.name: build_feed_schema(feed)}
        self._feed = feed
        self._days = VersionedTable(
            folder / "daily",
            f"{feed.id_column} STRING, {DAY} DATE, n_rows BIGINT, {build_columns_ddl(feed.counts, 'DOUBLE')}",
            partition=PERIOD_START["week"],
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Emit each distinct row only in the micro-batch where it first appears.

        `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
        map-side. `current_timestamp` is constant within a batch, including retries, so it identifies the batch.
        """
        return (
            streams[self._feed.name]
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*self._feed.cells)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .where("is_new")
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        if self._days.has(load):
            # The batch is already committed to the totals, but must be fully consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._days.merge(summed(batch_df, self._feed), self._added, load)

    def read(self) -> DataFrame:
        return self._days.read()

    def _added(self, daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(self._feed.id_column, DAY).agg(
            *sum_columns(["n_rows", *self._feed.counts])
        )
