"""Daily metrics tables for uploaded workbooks: per workbook, and the latest across all workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.periods import PERIOD_START
from gapledger.operators import sheets
from gapledger.sources.workbooks import parse_workbooks
from gapledger.spec import COUNTS, DAY, build_columns_ddl
from gapledger.storage.location import Location
from gapledger.storage.stored_table import VersionedTable

_FEED_DAY_SCHEMA = f"feed STRING, feed_id STRING, {DAY} DATE"
_WORKBOOKS_PER_PARTITION = 10_000


class WorkbookDaily:
    """Daily metrics with one row per valid workbook, feed, ID and day.

    The table is partitioned by `shelf`. Each load writes new partitions of several thousand workbooks each.
    An existing partition is rewritten only if one of its workbooks is reloaded.
    """

    def __init__(self, folder: Location):
        schema = f"workbook_id BIGINT, {_FEED_DAY_SCHEMA}, n_rows BIGINT, {build_columns_ddl(COUNTS, 'DOUBLE')}, shelf BIGINT"
        self._table = VersionedTable(folder, schema, partition="shelf")

    def load(self, uploads: DataFrame) -> None:
        """Load workbooks, replacing any existing rows with the same workbook IDs."""
        workbook_ids = uploads.select("workbook_id")
        n_existing_partitions = self._table.notes().get("n_shelves", 0)
        n_new_partitions = workbook_ids.count() // _WORKBOOKS_PER_PARTITION + 1
        partition_col = F.expr(
            f"{n_existing_partitions} + pmod(xxhash64(workbook_id), {n_new_partitions}) AS shelf"
        )
        daily_figures = (
            _extract_daily_figures(uploads)
            .drop("uploaded_at")
            .select("*", partition_col)
        )
        previous_partitions = self._table.log(
            "shelved", "workbook_id BIGINT, shelf BIGINT"
        ).join(workbook_ids, "workbook_id", "semi")
        self._table.rewrite(
            lambda existing: existing.join(
                workbook_ids, "workbook_id", "anti"
            ).unionByName(daily_figures),
            touching=previous_partitions.groupBy("workbook_id").agg(
                F.expr("max(shelf) AS shelf")
            ),
            logs={"shelved": workbook_ids.select("*", partition_col)},
            notes={"n_shelves": n_existing_partitions + n_new_partitions},
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("shelf")


class LatestFigures:
    """Daily metrics with one row per feed, ID and day, taken from the latest workbook containing that key."""

    def __init__(self, folder: Location):
        self._table = VersionedTable(
            folder,
            f"""{_FEED_DAY_SCHEMA}, uploaded_at TIMESTAMP_NTZ, workbook_id BIGINT, n_workbooks BIGINT,
                {build_columns_ddl(COUNTS, "DOUBLE")}""",
            partition=PERIOD_START["week"],
        )

    def upsert(self, uploads: DataFrame) -> None:
        """Upsert workbooks, which may arrive in any order. Already loaded workbooks are skipped before parsing."""
        new_uploads = uploads.join(
            self._table.log("loaded", "workbook_id BIGINT"), "workbook_id", "anti"
        )
        daily_figures = (
            _extract_daily_figures(new_uploads)
            .drop("n_rows")
            .withColumn("n_workbooks", F.lit(1))
        )
        self._table.merge(
            daily_figures,
            _get_latest_figures,
            logs={"loaded": new_uploads.select("workbook_id")},
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("uploaded_at")


def _extract_daily_figures(uploads: DataFrame) -> DataFrame:
    return sheets.aggregate_daily_counts(
        sheets.flatten_records(parse_workbooks(uploads))
    )


def _get_latest_figures(days: DataFrame) -> DataFrame:
    latest_sql = f"max(struct(uploaded_at, workbook_id, {', '.join(COUNTS)})) AS latest"
    return (
        days.groupBy("feed", "feed_id", DAY)
        .agg(F.expr(latest_sql), F.expr("sum(n_workbooks) AS n_workbooks"))
        .select("feed", "feed_id", DAY, "n_workbooks", "latest.*")
    )
