"""Streaming reconciliation of workbooks as they arrive in an inbox."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapledger.operators.frames import union_by_name
from gapledger.publishing.workbooks import WorkbookResults
from gapledger.sources.workbooks import (
    UPLOAD_SCHEMA,
    read_skipped_uploads,
    stream_uploads,
)
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load
from gapledger.streaming.base import StreamJob


class WorkbookInboxStream(StreamJob):
    """Processes only uploads not yet in the ledger, so retried batches and duplicate upload IDs are skipped."""

    schemas = {"uploads": UPLOAD_SCHEMA}

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.results = WorkbookResults(folder / "batches")
        self._watched: Location | None = None

    def start_on_folder(
        self, source: str, *, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that watches a folder of .xlsx files.

        Spark's file source ignores empty files and names starting with `_` or `.`, so each batch checks for those
        separately. A rate source with all rows filtered out triggers a batch even when there is no other input.
        """
        spark = self.folder.spark
        self._watched = Location(spark, str(source))
        rate_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        heartbeat_df = rate_df.where("value < 0").selectExpr("value AS workbook_id")
        return self.start(
            {"uploads": union_by_name([stream_uploads(spark, source), heartbeat_df])},
            every=every,
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["uploads"]

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        if self._watched:
            batch_df = batch_df.unionByName(
                read_skipped_uploads(self._watched, self.read())
            )
        self.results.add(batch_df)

    def read(self) -> DataFrame:
        return self.results.ledger()
