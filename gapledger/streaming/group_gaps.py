"""Daily gaps per group, updated incrementally from the feed streams."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns, sum_columns
from gapledger.functions.periods import PERIOD_START
from gapledger.operators.alignment import Alignment
from gapledger.operators.feeds import union_lead_metrics
from gapledger.operators.hierarchy import Hierarchy
from gapledger.spec import (
    DAY,
    FEEDS,
    GROUP_COLUMNS,
    LEADS,
    get_gaps_for_metrics,
    build_columns_ddl,
)
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load, VersionedTable
from gapledger.storage.workspace import stored
from gapledger.streaming.base import StreamJob, build_feed_schema

_GAPS = get_gaps_for_metrics(LEADS)
_NUMERIC_COLUMNS = (*LEADS, *(gap.name for gap in _GAPS))


class GroupGapStream(StreamJob):
    """Aligns each micro-batch independently and adds it to the stored daily group totals, which are additive.

    The query is stateless yet accepts arbitrarily late data: each batch rewrites the affected weekly partitions.
    """

    schemas = {feed.name: build_feed_schema(feed, lead_only=True) for feed in FEEDS}

    def __init__(self, folder: Location, raw_mapping_df: DataFrame):
        super().__init__(folder)
        self._hierarchy = Hierarchy.of(raw_mapping_df).stored_for_routing()
        self._hold_fixed(self._hierarchy.mapping)
        self._days = VersionedTable(
            folder / "group_days",
            f"{build_columns_ddl(GROUP_COLUMNS, 'STRING')}, {DAY} DATE, {build_columns_ddl(_NUMERIC_COLUMNS, 'DOUBLE')}",
            partition=PERIOD_START["week"],
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return union_lead_metrics(
            {feed: streams[feed.name].drop("received_at") for feed in FEEDS}
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        id_totals_df = stored(
            batch_df.groupBy("feed", "feed_id", DAY).agg(F.expr("sum(lead) AS lead"))
        )
        daily_df = (
            Alignment.of_leads(self._hierarchy, id_totals_df)
            .per_group()
            .select(*GROUP_COLUMNS, DAY, *LEADS)
        )
        self._days.rewrite(
            partial(_added, daily_df), id_totals_df, load, rebalance=False
        )

    def read(self) -> DataFrame:
        return self._days.read()


def _added(days: DataFrame, known: DataFrame) -> DataFrame:
    combined_df = known.select(days.columns).union(days)
    return (
        combined_df.groupBy(*GROUP_COLUMNS, DAY)
        .agg(*sum_columns(LEADS))
        .withColumns(gap_columns(_GAPS))
    )
