"""A versioned Parquet table with incremental merges, in which each load is applied exactly once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.storage.location import Location
from gapledger.storage.workspace import materialize, read_folders, run_concurrently

_PARTITION_COLUMN = "part"
_LOG_FAN_IN = 8


class Load(NamedTuple):
    """The idempotency key of a load: its name and, for streaming loads, the increasing batch ID."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    """Metadata for one table snapshot. Folder paths are relative to the table root."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    logs: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table with atomic commits. Supports only one writer at a time.

    A load rewrites the affected partitions into a new folder, then commits a version file listing each
    partition's current folder and the loads applied so far. A load that fails before the commit has no
    effect, and readers never see a partial write.

    Attributes:
        schema: The table schema as a DDL string.
        partition: SQL expression for the partition value, a date or an integer. If omitted, every load
            rewrites the whole table.
    """

    folder: Location
    schema: str
    partition: str | None = None

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of `touching` belong to."""
        return self._read(
            self.schema, self._touched(self._current(), touching).values()
        )

    def log(self, name: str, schema: str) -> DataFrame:
        """Read all committed rows of the named append-only log."""
        return self._read(schema, self._current().logs.get(name, []))

    def notes(self) -> dict[str, int]:
        """Return the integer metadata, such as a watermark, persisted by previous loads."""
        return self._current().notes

    def has(self, load: Load | None) -> bool:
        """Return whether the load has already been committed."""
        return (
            load is not None and self._current().loads.get(load.name, -1) >= load.number
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Upsert `updates_df`. `merge_fn` takes the union of existing and new rows and returns one row per key."""
        if not self.has(load):
            updates_df = materialize(updates_df) if self.partition else updates_df
            self.rewrite(
                lambda existing_df: merge_fn(existing_df.unionByName(updates_df)),
                updates_df,
                load,
                logs,
            )

    def rewrite(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame | None = None,
        load: Load | None = None,
        logs: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, int] | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the selected partitions with the result of applying `transform_fn` to their rows.

        Args:
            touching: Rows that identify the partitions to overwrite. If omitted, all are overwritten.
            load: Idempotency key that makes a retry a no-op. Not needed if the transform is idempotent.
            logs: Rows to append to side tables, committed atomically with the load.
            notes: Integer metadata to persist for later loads.
            rebalance: Shuffle by partition to minimize the file count. Can be disabled if the transform ends in a
                shuffle by key and is already evenly distributed; each task then writes one file per partition.
        """
        if self.has(load):
            return
        version = self._current()
        affected = self._touched(version, touching)
        existing_df = self._read(self.schema, affected.values())
        result_df = (
            transform_fn(existing_df)
            .to(existing_df.schema)
            .withColumn(_PARTITION_COLUMN, self._part())
        )
        if self.partition and rebalance:
            result_df = result_df.hint("rebalance", _PARTITION_COLUMN)

        data_dir, logs = f"data/{uuid.uuid4().hex}", logs or {}
        _, *log_folders = run_concurrently(
            self.folder.spark,
            partial(
                result_df.write.partitionBy(_PARTITION_COLUMN).parquet,
                (self.folder / data_dir / "rows").path,
            ),
            *(
                partial(self._append, version, name, df, f"{data_dir}/logs/{name}")
                for name, df in logs.items()
            ),
        )

        unchanged = {
            value: folder
            for value, folder in version.partitions.items()
            if value not in affected
        }
        new = {
            name.partition("=")[2]: f"{data_dir}/rows/{name}"
            for name in (self.folder / data_dir / "rows").names()
        }
        if unchanged.keys() & new.keys():
            raise ValueError(
                "the revision has rows in a partition that it was not given"
            )
        self._commit(
            _Version(
                version.number + 1,
                unchanged | new,
                version.logs | dict(zip(logs, log_folders)),
                version.loads | dict([load] if load else []),
                version.notes | dict(notes or {}),
                version.appends
                | {name: version.appends.get(name, 0) + 1 for name in logs},
            )
        )

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference, for a retention job to delete between loads."""
        version = self._current()
        referenced = set(version.partitions.values()).union(*version.logs.values())
        roots = [
            f"data/{write_id}/{kind}"
            for write_id in (self.folder / "data").names()
            for kind in ("rows", "logs")
        ]
        all_folders = [
            f"{root}/{name}" for root in roots for name in (self.folder / root).names()
        ]
        return [
            (self.folder / folder).path
            for folder in all_folders
            if folder not in referenced
        ]

    def _part(self) -> Column:
        return F.expr(f"string({self.partition or 0})")

    def _touched(self, version: _Version, touching: DataFrame | None) -> dict[str, str]:
        if touching is None or not self.partition or not version.partitions:
            return version.partitions
        partitions_df = touching.selectExpr(
            f"{self.partition} AS {_PARTITION_COLUMN}"
        ).distinct()
        values = {
            value
            for (value,) in partitions_df.select(
                F.col(_PARTITION_COLUMN).cast("string")
            ).collect()
        }
        return {
            value: folder
            for value, folder in version.partitions.items()
            if value in values
        }

    def _append(
        self, version: _Version, name: str, df: DataFrame, target: str
    ) -> list[str]:
        """Append rows to a log and return its updated list of folders.

        Uses tiered compaction: every 8th append merges in the previous seven folders, every 64th also merges
        seven compacted folders, and so on. Folder count and write amplification grow logarithmically with loads.
        """
        folders = version.logs.get(name, [])
        count = version.appends.get(name, 0) + 1
        n_retained = len(folders)
        while count % _LOG_FAN_IN == 0:
            count = count // _LOG_FAN_IN
            n_retained = n_retained - (_LOG_FAN_IN - 1)
        if folders_to_compact := folders[n_retained:]:
            df = df.unionByName(
                self._read(df.schema.toNullable().toDDL(), folders_to_compact)
            )
        df.write.parquet((self.folder / target).path)
        return [*folders[:n_retained], target]

    def _read(self, schema: str, folders: Iterable[str]) -> DataFrame:
        return read_folders(
            self.folder.spark, schema, [self.folder / folder for folder in folders]
        )

    def _current(self) -> _Version:
        latest = (self.folder / "versions").last_number()
        if latest == 0:
            return _Version()
        return _Version(
            **json.loads((self.folder / "versions" / str(latest)).read_text())
        )

    def _commit(self, version: _Version) -> None:
        text = json.dumps(asdict(version), indent=1)
        (self.folder / "versions").publish(
            str(version.number), lambda temp_file: temp_file.write_text(text)
        )
