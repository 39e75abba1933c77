"""Read and write CSV files using a shared dialect that preserves cell text exactly."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gapledger.storage.location import Location

_HEADER_READERS = 16
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so keep each one small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    *,
    gzip: bool = False,
) -> None:
    """Write CSV files, each with a header row, to a new folder. Use `append` mode to add to an existing one."""
    frame.write.partitionBy(*partition_by).options(
        **_DIALECT, **(_GZIP_OPTIONS if gzip else {})
    ).csv(path, mode)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or folder, failing if any file's header does not match the schema.

    Without `schema`, every column in the header is read as a string. Types are never inferred,
    because that would turn IDs such as `007` and `12e45678` into numbers. Cells may contain line breaks, so
    files are read in parallel but are not splittable.
    """
    reader = spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False)
    if schema is None:
        schema = StructType(
            [StructField(header, StringType()) for header in reader.csv(path).columns]
        )
    return reader.schema(schema).csv(path)


def read_csv_by_header(
    spark: SparkSession, path: str, split_above: int = 128 << 20
) -> dict[str, DataFrame]:
    """Read a CSV file or folder into one string-typed DataFrame per distinct header, keyed by its first file's path.

    Only the header of each file is fetched to group the files; empty files are skipped. Column names match the
    header exactly, including duplicates. If a file exceeds `split_above` bytes, its group is scanned for
    multiline cells, and if there are none, the files are split across tasks.
    """
    files = [
        Location(spark, unquote(uri))
        for uri in sorted(spark.read.text(path).inputFiles())
    ]
    files_by_header, tables = defaultdict(dict), {}
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for file, header, size in zip(
            files, pool.map(_read_header, files), pool.map(Location.size, files)
        ):
            files_by_header[header][file] = size
    files_by_header.pop((), None)
    base_path_option = {"basePath": path} if Location(spark, path).is_folder() else {}
    for header, file_sizes in files_by_header.items():
        paths = [file.as_pattern for file in file_sizes]
        should_split = max(
            file_sizes.values()
        ) > split_above and _has_one_record_per_line(spark, paths)
        schema = StructType(
            [StructField(f"_c{index}", StringType()) for index in range(len(header))]
        )
        df = spark.read.options(
            **_DIALECT, **base_path_option, multiLine=not should_split
        ).csv(paths, schema)
        tables[next(iter(file_sizes)).path] = df.toDF(
            *header, *df.columns[len(header) :]
        )
    return tables


def _has_one_record_per_line(spark: SparkSession, paths: list[str]) -> bool:
    lines = spark.read.text(paths)
    return lines.where(~lines["value"].rlike(_COMPLETE_RECORD_PATTERN)).isEmpty()


def _read_header(file: Location) -> tuple[str, ...]:
    with closing(file.lines()) as lines:
        records = csv.reader(
            line.removeprefix("\N{BYTE ORDER MARK}") + "\n" for line in lines
        )
        return tuple(next(filter(None, records), ()))
