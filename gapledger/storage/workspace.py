"""Scratch space that outlives any executor, under the cluster's `spark.checkpoint.dir`."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gapledger.storage.location import Location

Result = TypeVar("Result")

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SETUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, and use it as Spark's checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary folder that lasts until
    the Python process exits.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        path = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            path = Path(_get_temporary_folder().name).as_uri()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    return Location(spark, path)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the given output folder, defaulting to a new one under the shared folder."""
    return (
        Location(spark, str(output))
        if output
        else get_shared_folder(spark) / "gapledger-outputs" / uuid.uuid4().hex
    )


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a new folder for intermediate data, scoped to the application and safe to delete once it ends."""
    return (
        get_shared_folder(spark)
        / "gapledger-scratch"
        / spark.sparkContext.applicationId
        / uuid.uuid4().hex
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to compute it once and truncate its lineage. Preserves partitioning and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(
    frame: DataFrame, output: str | None = None, *, partition_by: str | None = None
) -> DataFrame:
    """Write `frame` as a new Parquet table and read it back.

    Unlike a checkpoint, the table has size statistics and supports column pruning. Partitioned output is
    rebalanced first, which splits large partitions across files and writes small ones as a single file.
    """
    spark = frame.sparkSession
    path = resolve_output_folder(spark, output).path
    if partition_by:
        frame.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            path
        )
    else:
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path).selectExpr(*frame.columns)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a scratch Parquet table."""
    return written(frame, new_scratch_folder(frame.sparkSession).path)


def read_folders(
    spark: SparkSession, schema: str, folders: Sequence[Location]
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*(folder.path for folder in folders))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@functools.cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="gapledger-", ignore_cleanup_errors=True)
