"""Alerts for placements that the buyer reported but whose server metrics missed the deadline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapledger.functions.figures import sum_columns
from gapledger.functions.periods import PERIOD_START
from gapledger.operators.feeds import union_lead_metrics
from gapledger.operators.frames import union_by_name
from gapledger.operators.mapping import clean_mapping, get_distinct_links
from gapledger.operators.skew import bridge_join
from gapledger.spec import BUYER, DAY, SERVER
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load, VersionedTable
from gapledger.storage.workspace import materialize, stored
from gapledger.streaming.base import StreamJob, build_feed_schema

_FEEDS = (BUYER, SERVER)
_ID_DAY_KEY = ["feed", "feed_id", DAY]
_ALERT_SCHEMA = f"server_id STRING, {DAY} DATE, due_at TIMESTAMP_NTZ, n_creatives BIGINT, buyer_requested DOUBLE"
_SUM_SCHEMA = f"feed STRING, feed_id STRING, {DAY} DATE, lead DOUBLE"
_CLOSED_THROUGH = "closed_through"
_NO_DAY = -(10**9)


class OverdueStream(StreamJob):
    """Maintains on-time totals per ID and day, and evaluates each day for alerts once its deadline passes.

    Each feed should arrive in `received_at` order, but one may run ahead of the other, so the job tracks a
    watermark per feed and closes days by the slower one. Closing a day and writing its alerts is atomic, so no
    alert is lost or duplicated. Spark's built-in watermark cannot do this: it must be defined on the windowing
    column, whereas here the arrival time closes the reporting day.

    A row that was received on time but reaches the stream after its day was closed is not discarded. It is
    logged as `belated` and its day is re-evaluated, which raises or retracts only the alerts that changed.

    Args:
        days_allowed: Number of days from the start of a reporting day to its deadline.
        days_of_patience: Maximum days a feed may lag the other before it is considered idle and no longer waited
            for. Required for long-running jobs; a job that stops once it has caught up calls `settle` instead.
    """

    schemas = {feed.name: build_feed_schema(feed, lead_only=True) for feed in _FEEDS}

    def __init__(
        self,
        folder: Location,
        raw_mapping_df: DataFrame,
        days_allowed: int = 3,
        days_of_patience: int | None = None,
    ):
        super().__init__(folder)
        self._days_allowed = days_allowed
        self._days_of_patience = days_of_patience
        self._due_day = f"date_add({DAY}, {days_allowed})"
        self._members = stored(
            get_distinct_links(
                clean_mapping(raw_mapping_df), "server_id", "creative_id"
            )
        )
        self._hold_fixed(self._members)
        self._days = VersionedTable(
            folder / "on_time", _SUM_SCHEMA, partition=PERIOD_START["week"]
        )

    def start(
        self, streams: Mapping[str, DataFrame], *, every: str | None = None
    ) -> StreamingQuery:
        if every and self._days_of_patience is None:
            raise ValueError(
                "a stream without end needs days_of_patience, or a silent feed holds back every alert"
            )
        return super().start(streams, every=every)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Union the feeds, nulling the ID and day of invalid or late rows so they only advance the watermark."""
        is_on_time = f"feed_id IS NOT NULL AND date(received_at) < {self._due_day}"
        return union_lead_metrics(
            {feed: streams[feed.name] for feed in _FEEDS}, usable_only=False
        ).selectExpr(
            "feed",
            f"if({is_on_time}, feed_id, NULL) AS feed_id",
            f"if({is_on_time}, {DAY}, NULL) AS {DAY}",
            "lead",
            "unix_date(date(received_at)) AS clock",
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        if self._days.has(load):
            return
        updates_df = materialize(
            batch_df.groupBy(_ID_DAY_KEY).agg(
                *sum_columns(["lead"]), F.expr("max(clock) AS clock")
            )
        )
        watermarks = self._clocks()
        for feed, watermark in updates_df.groupBy("feed").max("clock").collect():
            watermarks[feed] = max(watermark, watermarks.get(feed, watermark))
        candidate_days = (
            [min(watermarks.values())] if len(watermarks) == len(_FEEDS) else []
        )
        if self._days_of_patience is not None:
            candidate_days += [
                watermark - self._days_of_patience for watermark in watermarks.values()
            ]
        self._advance(
            max(candidate_days, default=None),
            watermarks,
            updates_df.drop("clock").dropna(),
            load,
        )

    def settle(self) -> None:
        """Close days using the faster feed's watermark. Call this after all available input has been processed.

        This raises the alerts even if the server feed has stopped entirely.
        """
        if watermarks := self._clocks():
            self._advance(
                max(watermarks.values()), watermarks, self.belated().limit(0), None
            )

    def read(self) -> DataFrame:
        return self._days.log("alerts", _ALERT_SCHEMA).exceptAll(
            self._days.log("withdrawn", _ALERT_SCHEMA)
        )

    def belated(self) -> DataFrame:
        """Return on-time totals per batch, feed, ID and day that reached the stream after their day was closed."""
        return self._days.log("belated", _SUM_SCHEMA)

    def _clocks(self) -> dict[str, int]:
        """Return the watermark of each feed seen so far: its latest arrival date, in days since the Unix epoch."""
        return {
            name: value
            for name, value in self._days.notes().items()
            if name != _CLOSED_THROUGH
        }

    def _advance(
        self,
        as_of_day: int | None,
        watermarks: dict[str, int],
        updates_df: DataFrame,
        load: Load | None,
    ) -> None:
        """Merge the updates and evaluate alerts for days that become due by `as_of_day` or are reopened."""
        last_closed = self._days.notes().get(_CLOSED_THROUGH, _NO_DAY)
        day = F.unix_date(DAY)
        cutoff = (
            last_closed
            if as_of_day is None
            else max(as_of_day - self._days_allowed, last_closed)
        )
        delayed_df = updates_df.where(day <= last_closed)
        logs = {}
        reopened_days = [
            epoch_day for (epoch_day,) in delayed_df.select(day).distinct().collect()
        ]
        if cutoff > last_closed or reopened_days:
            needs_evaluation = day.between(last_closed + 1, cutoff) | day.isin(
                reopened_days
            )
            logs = {
                "alerts": self._alerts(
                    self._days.read().unionByName(updates_df).where(needs_evaluation)
                )
            }
        if reopened_days:
            old_df = self.read().where(day.isin(reopened_days))
            new_df = materialize(logs["alerts"])
            logs = {
                "alerts": new_df.exceptAll(old_df),
                "withdrawn": old_df.exceptAll(new_df),
                "belated": delayed_df,
            }
        if load or logs:
            metadata = {**watermarks, _CLOSED_THROUGH: cutoff}
            self._days.rewrite(
                lambda df: _added(df.unionByName(updates_df)),
                updates_df,
                load,
                logs,
                metadata,
            )

    def _alerts(self, due_df: DataFrame) -> DataFrame:
        by_creative_day = due_df.where("feed = 'buyer'").groupBy(
            F.col("feed_id").alias("creative_id"), DAY
        )
        buyer_df = bridge_join(
            self._members, by_creative_day.agg(*sum_columns(["lead"])), ["creative_id"]
        )
        server_df = due_df.where("feed = 'server'").selectExpr(
            "feed_id AS server_id", DAY
        )
        return (
            union_by_name([buyer_df, server_df])
            .groupBy("server_id", DAY)
            .agg(
                F.expr("bool_and(creative_id IS NOT NULL) AS overdue"),
                F.expr(f"CAST({self._due_day} AS TIMESTAMP_NTZ) AS due_at"),
                F.expr("count(*) AS n_creatives"),
                F.expr("sum(lead) AS buyer_requested"),
            )
            .where("overdue")
            .drop("overdue")
        )


def _added(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(_ID_DAY_KEY).agg(*sum_columns(["lead"]))
