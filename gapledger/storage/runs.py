"""Manage runs: sets of outputs that share a timestamp and are published atomically."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapledger.sources.csv_files import read_csv, write_csv
from gapledger.storage.location import Location

CSV_FORMATS = ("csv", "csv.gz")

_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_TIMESTAMP_PATTERN = re.compile(r"\d{8}_\d{6}")
_SETTINGS_FILE = "_settings.json"
_LAYOUT_FILE = "_layout.json"
_FINISHED_MARKER = "_FINISHED"


class RunError(RuntimeError):
    """Raised when a run is in an invalid state for the requested operation."""


@dataclass(frozen=True)
class Run:
    """A run directory, `<root>/<YYYYMMDD_HHMMSS>`, with one subdirectory per output.

    An output becomes visible only when it is complete, and the run is committed only once it is marked
    finished. An unfinished run can be resumed and reuses its completed outputs.
    """

    folder: Location

    @classmethod
    def start(
        cls,
        root: Location,
        settings: Mapping[str, Any],
        *,
        stamp: str | None = None,
        resume: bool = False,
    ) -> Run:
        """Start a run with the next unused UTC timestamp.

        Args:
            settings: Run configuration. A run can only be resumed with identical settings.
            stamp: Start or resume the run with this timestamp instead.
            resume: Resume the latest run instead, if it is unfinished and its settings match.
        """
        if stamp is not None and not _TIMESTAMP_PATTERN.fullmatch(stamp):
            raise ValueError(f"a run stamp has the form YYYYMMDD_HHMMSS, not '{stamp}'")
        if resume and stamp is None:
            for latest_run in _list_runs(root)[-1:]:
                if not latest_run.finished and latest_run.settings == settings:
                    return latest_run
        run = cls(root / (stamp or _find_unused_timestamp(root)))
        if run.finished:
            raise RunError(f"{run.folder.path} is finished and is never written again")
        if stamp is None or run.settings is None:
            run.folder.publish(
                _SETTINGS_FILE, lambda staging: staging.write_text(json.dumps(settings))
            )
        elif run.settings != settings:
            raise RunError(
                f"{run.folder.path} was started with other settings: {run.settings}"
            )
        return run

    @property
    def stamp(self) -> str:
        return self.folder.name

    @property
    def finished(self) -> bool:
        return (self.folder / _FINISHED_MARKER).exists()

    @property
    def settings(self) -> dict[str, Any] | None:
        settings_file = self.folder / _SETTINGS_FILE
        return json.loads(settings_file.read_text()) if settings_file.exists() else None

    @property
    def outputs(self) -> list[str]:
        return self.folder.names()

    def write(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build and write an output unless an earlier attempt completed it, then read it back."""
        return read_output(
            self.publish(
                name,
                lambda staging: write_output(
                    build_fn(), staging, file_format, partition_by
                ),
            )
        )

    def publish(self, name: str, write_fn: Callable[[Location], object]) -> Location:
        """Publish an output atomically using `write_fn`, unless an earlier attempt completed it."""
        if not (self.folder / name).exists():
            if self.finished:
                raise RunError(
                    f"{self.folder.path} is finished and is never written again"
                )
            self.folder.publish(name, write_fn)
        return self.folder / name

    def finish(self) -> None:
        (self.folder / _FINISHED_MARKER).write_text("")

    def read(self, name: str) -> DataFrame:
        """Read one output of a finished run."""
        if not self.finished:
            raise RunError(f"{self.folder.path} is not finished")
        return read_output(self.folder / name)


def finished_runs(spark: SparkSession, output_dir: str) -> list[Run]:
    """List the finished runs in a directory, oldest first."""
    return [run for run in _list_runs(Location(spark, str(output_dir))) if run.finished]


def write_output(
    df: DataFrame,
    output_dir: Location,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame with a sidecar file recording its format and schema, so reads need no schema inference."""
    if file_format in CSV_FORMATS:
        write_csv(df, output_dir.path, partition_by, gzip=file_format == "csv.gz")
    else:
        df.write.partitionBy(*partition_by).format(file_format).save(output_dir.path)
    (output_dir / _LAYOUT_FILE).write_text(
        json.dumps({"format": file_format, "schema": df.schema.jsonValue()})
    )


def read_output(output_dir: Location, *other_dirs: Location) -> DataFrame:
    """Read one or more directories written by `write_output`. All must have the same format and schema."""
    layout = json.loads((output_dir / _LAYOUT_FILE).read_text())
    schema = StructType.fromJson(layout["schema"])
    paths = [location.path for location in (output_dir, *other_dirs)]
    if layout["format"] in CSV_FORMATS:
        return read_csv(output_dir.spark, paths, schema)
    return output_dir.spark.read.load(paths, layout["format"], schema)


def _list_runs(root: Location) -> list[Run]:
    return [
        Run(root / name) for name in root.names() if _TIMESTAMP_PATTERN.fullmatch(name)
    ]


def _find_unused_timestamp(root: Location) -> str:
    timestamp = datetime.now(timezone.utc)
    while (root / timestamp.strftime(_TIMESTAMP_FORMAT)).exists():
        timestamp += timedelta(seconds=1)
    return timestamp.strftime(_TIMESTAMP_FORMAT)
