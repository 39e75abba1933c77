"""Tables holding the current state of the mapping and the summary derived from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.operators.alignment import Alignment
from gapledger.operators.changes import COMPARED_COLUMNS, compare_lead_metrics
from gapledger.operators.edits import STATE_SCHEMA, latest_states, original_states
from gapledger.operators.feeds import union_lead_metrics
from gapledger.operators.hierarchy import Hierarchy, with_feed_availability
from gapledger.operators.mapping import with_group
from gapledger.sources.loads import (
    KEY_BITMAP_SCHEMA,
    filter_unprocessed_rows,
    build_key_bitmap,
)
from gapledger.spec import GROUP_COLUMNS, ID_COLUMNS, MAIN_GAP, Feed, build_columns_ddl
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load, VersionedTable
from gapledger.storage.workspace import stored


class StoredMapping:
    """The latest state of each mapping row, partitioned by ranges of one million `row_ord` values."""

    def __init__(self, location: Location, raw_mapping: DataFrame):
        """Open the table and run the initial load from `raw_mapping`, unless it has already run."""
        self._table = VersionedTable(
            location, STATE_SCHEMA, partition="pmod(row_ord DIV 1000000, 1024)"
        )
        logs = {"original": build_key_bitmap(raw_mapping, "row_ord")}
        self._table.rewrite(
            lambda _: original_states(raw_mapping), load=Load("original"), logs=logs
        )

    def appended(self, raw_mapping: DataFrame) -> DataFrame:
        """Return the rows appended to the raw mapping since the initial load."""
        return filter_unprocessed_rows(
            raw_mapping, "row_ord", self._table.log("original", KEY_BITMAP_SCHEMA)
        )

    def merge(self, states: DataFrame, load: Load | None = None) -> None:
        """Upsert edited or appended row states. The merge is idempotent and order-independent."""
        self._table.merge(latest_states(states), latest_states, load)

    def states(self, partition_filter_df: DataFrame | None = None) -> DataFrame:
        """Return each row's latest state, including deletions.

        If `partition_filter_df` is given, read only the partitions that its rows belong to.
        """
        return self._table.read(partition_filter_df)

    def read(self) -> DataFrame:
        """Return the rows that have an ID, with their group and the ID of the last applied edit."""
        return with_group(self.states()).selectExpr(
            "row_ord", *ID_COLUMNS, *GROUP_COLUMNS, "edit_id AS last_edit_id"
        )


class StoredSummary:
    """Lead metric totals and the main gap for each group.

    Feeds are pre-aggregated by ID once, so the cost of a refresh scales only with the size of the mapping. This
    makes it cheap enough to recompute every group, since an edit can affect groups its row does not reference.
    """

    def __init__(self, location: Location, feeds: Mapping[Feed, DataFrame]):
        self._table = VersionedTable(
            location,
            f"{build_columns_ddl(GROUP_COLUMNS, 'STRING')}, {build_columns_ddl(COMPARED_COLUMNS, 'DOUBLE')}",
        )
        self._supplied = list(feeds)
        self._id_totals = stored(
            union_lead_metrics(feeds)
            .groupBy("feed", "feed_id")
            .agg(F.expr("sum(lead) AS lead"))
        )

    def start_from(self, mapping: DataFrame) -> None:
        """Run the initial load from a cleaned mapping, unless it has already run."""
        self._table.rewrite(lambda _: self._figures(mapping), load=Load("original"))

    def refresh(self, mapping: DataFrame) -> DataFrame:
        """Insert, update and delete groups to match a cleaned mapping, and return the per-group diff."""
        diff = stored(
            compare_lead_metrics(self.read(), self._figures(mapping), GROUP_COLUMNS)
        )
        changed_groups = diff.where("change_kind <> 'same'")
        upserts = changed_groups.where("change_kind <> 'removed'").selectExpr(
            *GROUP_COLUMNS, *(f"new_{name} AS {name}" for name in COMPARED_COLUMNS)
        )
        if not changed_groups.isEmpty():
            self._table.rewrite(
                lambda df: df.join(
                    changed_groups, list(GROUP_COLUMNS), "anti"
                ).unionByName(upserts)
            )
        return diff

    def read(self) -> DataFrame:
        return self._table.read()

    def _figures(self, mapping: DataFrame) -> DataFrame:
        hierarchy = Hierarchy.resolve(with_feed_availability(mapping, self._supplied))
        totals = Alignment.of_leads(
            hierarchy, self._id_totals, by=()
        ).all_group_totals()
        return totals.withColumns(gap_columns([MAIN_GAP], rounded=True))
