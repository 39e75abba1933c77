"""Shared logic for starting streaming jobs and replaying historical data through them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from gapledger.operators.frames import union_by_name
from gapledger.sources.loads import (
    UNLIMITED_FILE_AGE_OPTIONS,
    KEY_BITMAP_SCHEMA,
    bucket_by_time_quantile,
    land,
    filter_unprocessed_rows,
    build_key_bitmap,
)
from gapledger.sources.tables import InputError
from gapledger.spec import Feed, build_columns_ddl
from gapledger.storage.location import Location
from gapledger.storage.stored_table import Load
from gapledger.storage.workspace import read_folders, run_concurrently

_MAPPING_DIGEST_FILE = "_mapping_digest"


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into results stored in the same folder as the checkpoint.

    After a restart, Spark retries the unfinished batch with the same batch ID. The results track the
    committed batch IDs, so each batch is applied exactly once.

    Attributes:
        schemas: The declared schema of each input stream, by name.
        session_defaults: Spark settings for this job's query, applied unless the session already sets them.
    """

    schemas: Mapping[str, str]
    session_defaults: Mapping[str, str] = {}

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Combine the input streams into a single stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: Load) -> None:
        """Merge one micro-batch into the results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results as of the last committed batch."""

    def start(
        self, streams: Mapping[str, DataFrame], *, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. "5 minutes", or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, Load("stream", batch_id)
                )
            )
            .trigger(**trigger)
        )
        with _temporary_session_defaults(self.folder.spark, self.session_defaults):
            return writer.start()

    def watch(self, inbox: Location, **options: object) -> dict[str, DataFrame]:
        """Create a Parquet file stream for each input, reading `inbox/<name>` recursively."""
        streams = {}
        for name, schema in self.schemas.items():
            (inbox / name).make_folder()
            reader = self.folder.spark.readStream.schema(schema).options(
                recursiveFileLookup=True, **options
            )
            streams[name] = reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
                (inbox / name).path
            )
        return streams

    def replay(
        self,
        tables: Mapping[str, DataFrame],
        time_col: str,
        key: str,
        n_batches: int = 3,
    ) -> None:
        """Replay unprocessed rows through the job's inbox in time order, running the query after each batch.

        Rows are identified by the integer column `key`. Each call stages its batches atomically with a bitmap
        of their keys, so a later call first finishes any interrupted replay and then processes the new rows.
        """
        staging = self.folder / "waiting"
        inbox = self.folder / "inbox"
        new_dfs = {
            name: filter_unprocessed_rows(df, key, _read_key_bitmaps(staging, name))
            for name, df in tables.items()
        }
        if not all(df.isEmpty() for df in new_dfs.values()):
            staging.publish(
                str(staging.last_number() + 1),
                partial(self._lay_out, new_dfs, time_col, key, n_batches),
            )
        pending_batches = defaultdict(dict)
        for name in tables:
            for batch_folder in staging.matching(f"[0-9]*/{name}/*=*"):
                pending_batches[
                    int(batch_folder.path.split("/")[-3]), batch_folder.name
                ][name] = batch_folder
        streams = self.watch(inbox)
        for run_id, batch_name in sorted(pending_batches):
            for name, batch_folder in pending_batches[run_id, batch_name].items():
                batch_folder.move_to(inbox / name / f"{run_id}-{batch_name}")
            self.start(streams).awaitTermination()
        if not pending_batches:
            self.start(streams).awaitTermination()

    def _hold_fixed(self, mapping_df: DataFrame) -> None:
        """Refuse to go on with another mapping than the one that the results so far were made with."""
        digest = str(
            mapping_df.selectExpr(
                "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38)))"
            ).first()[0]
        )
        if not (self.folder / _MAPPING_DIGEST_FILE).exists():
            self.folder.publish(
                _MAPPING_DIGEST_FILE, lambda temp_file: temp_file.write_text(digest)
            )
        elif (self.folder / _MAPPING_DIGEST_FILE).read_text() != digest:
            raise InputError(
                f"{self.folder.path} was built with another mapping; start anew in another folder"
            )

    def _lay_out(
        self,
        tables: Mapping[str, DataFrame],
        time_col: str,
        key: str,
        n_batches: int,
        folder: Location,
    ) -> None:
        timestamps_df = union_by_name(df.select(time_col) for df in tables.values())
        time_bucket = bucket_by_time_quantile(timestamps_df, time_col, n_batches)
        actions = []
        for name, df in tables.items():
            actions.append(
                partial(
                    land,
                    df,
                    time_bucket,
                    folder / name,
                    _cast_to_schema(self.schemas[name]),
                )
            )
            actions.append(
                partial(
                    build_key_bitmap(df, key).write.parquet,
                    (folder / "receipts" / name).path,
                )
            )
        run_concurrently(folder.spark, *actions)


def build_feed_schema(feed: Feed, *, lead_only: bool = False) -> str:
    """Build the DDL schema for streaming a raw feed. `lead_only` omits all count columns but the lead metric."""
    columns = [
        column
        for column in feed.cells
        if not lead_only or column == feed.lead or column not in feed.counts
    ]
    return f"{build_columns_ddl(columns, 'STRING')}, received_at TIMESTAMP_NTZ"


def _read_key_bitmaps(staging: Location, name: str) -> DataFrame:
    return read_folders(
        staging.spark, KEY_BITMAP_SCHEMA, staging.matching(f"[0-9]*/receipts/{name}")
    )


def _cast_to_schema(schema: str) -> list[Column]:
    return [
        F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset. A query copies the session config at startup, so it keeps them."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
