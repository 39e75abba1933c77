"""Find the unprocessed rows of a growing table and split them into incremental loads by arrival time.

A job tracks processed rows in a *key bitmap*, which stores their integer keys in blocks of 64 consecutive values.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.functions.cells import DATE_TYPES
from gapledger.operators.skew import bridge_join
from gapledger.sources.tables import InputError
from gapledger.storage.location import Location
from gapledger.storage.workspace import materialize, new_scratch_folder

KEY_BITMAP_SCHEMA = "block BIGINT, bits BIGINT"

# By default, a streaming file source ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}

_LOAD_COLUMN = "load"

# A load often has only a few files, and Parquet splits at row group boundaries, so small groups keep reads parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 << 20}


def build_key_bitmap(rows: DataFrame, key: str) -> DataFrame:
    """Encode the keys as 64-bit bitmaps, compressing contiguous keys by a factor of 64."""
    bits = F.expr(f"bit_or(shiftleft(1L, int(bigint({key}) & 63))) AS bits")
    return rows.groupBy(F.expr(f"shiftright(bigint({key}), 6) AS block")).agg(bits)


def filter_unprocessed_rows(
    rows: DataFrame, key: str, processed_bitmaps: DataFrame
) -> DataFrame:
    """Return the rows whose `key` is not in `processed_bitmaps`. The key must be non-null.

    Only the key column is read for processed rows. New keys are usually above the high-water mark and are
    selected with a pushed-down filter. Only late-arriving keys below the mark require a join.
    """
    if key not in rows.columns:
        raise InputError(
            f"the column '{key}' is needed to tell new rows from those that were loaded before"
        )
    max_block = (
        processed_bitmaps.groupBy("block")
        .agg(F.expr("bit_or(bits) AS bits"))
        .orderBy(F.desc("block"))
        .first()
    )
    if max_block is None:
        return rows
    high_water_mark = (
        64 * max_block["block"] + (max_block["bits"] % 2**64).bit_length() - 1
    )
    new_rows = rows.where(F.col(key) > high_water_mark)
    overlap_rows = rows.where(F.col(key) <= high_water_mark)
    late_bitmaps = materialize(
        build_key_bitmap(overlap_rows, key)
        .unionByName(
            processed_bitmaps.withColumnRenamed("bits", "taken"),
            allowMissingColumns=True,
        )
        .groupBy(F.col("block").alias("_block"))
        .agg(F.expr("bit_or(bits) & ~coalesce(bit_or(taken), 0) AS _missed"))
        .where("_missed <> 0")
    )
    if late_bitmaps.isEmpty():
        return new_rows
    candidate_rows = bridge_join(
        late_bitmaps,
        overlap_rows.withColumn("_block", F.expr(f"shiftright(bigint({key}), 6)")),
        ["_block"],
    )
    return new_rows.unionByName(
        candidate_rows.where(f"getbit(_missed, int(bigint({key}) & 63)) = 1").drop(
            "_block", "_missed"
        )
    )


def split_into_monthly_loads(rows: DataFrame, time_column: str) -> dict[str, DataFrame]:
    """Split the rows into one load per calendar month, keyed by names such as `2026-01`, oldest first."""
    is_date_type = isinstance(rows.schema[time_column].dataType, DATE_TYPES)
    month_expr = (
        f"trunc(date({time_column}), 'month')"
        if is_date_type
        else f"left(string({time_column}), 7)"
    )
    return {
        re.sub(r"(?<=-\d\d)-01\Z", "", name): load
        for name, load in _stage_loads(rows, F.expr(month_expr)).items()
    }


def split_into_equal_loads(
    rows: DataFrame, time_column: str, n_loads: int
) -> dict[str, DataFrame]:
    """Split the rows into up to `n_loads` time ranges with similar row counts, keyed by load name, oldest first."""
    return _stage_loads(rows, bucket_by_time_quantile(rows, time_column, n_loads))


def bucket_by_time_quantile(rows: DataFrame, time_column: str, n_loads: int) -> Column:
    """Return a load name column that buckets rows by approximate time quantile. Equal timestamps share a bucket.

    Rows with a null timestamp are assigned to the first load.
    """
    quantiles = ", ".join(str(index / n_loads) for index in range(1, n_loads + 1))
    (upper_bounds,) = rows.selectExpr(
        f"CAST(percentile_approx({time_column}, array({quantiles}), 100) AS ARRAY<STRING>)"
    ).first()
    time_type = rows.schema[time_column].dataType
    above_bound_flags = [
        F.when(F.col(time_column) > F.lit(bound).cast(time_type), 1).otherwise(0)
        for bound in (upper_bounds or [])[:-1]
    ]
    return F.lpad(
        sum(above_bound_flags, F.lit(1)).cast("string"), len(str(n_loads)), "0"
    )


def land(
    rows: DataFrame,
    load_name: Column,
    folder: Location,
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Write the rows partitioned by load name in a single pass. Partition names sort chronologically."""
    loads = rows.select(*columns, load_name.alias(_LOAD_COLUMN))
    loads.write.partitionBy(_LOAD_COLUMN).options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        folder.path
    )


def _stage_loads(rows: DataFrame, load_name: Column) -> dict[str, DataFrame]:
    """Stage the loads in a scratch folder so that each can be read without scanning the others."""
    folder = new_scratch_folder(rows.sparkSession)
    land(rows, load_name, folder)
    reader = rows.sparkSession.read.schema(rows.schema)
    return {
        name.partition("=")[2]: reader.parquet((folder / name).path)
        for name in folder.names()
    }
