"""Read uploaded .xlsx workbooks into DataFrames. Each workbook is the full input of one reconciliation.

Uploads are rows of `workbook_id`, `file_name`, `uploaded_at` and `file_bytes`. Each file is parsed into
chunks by a single task. Every chunk includes the header rows of all the file's sheets, so validation and
column selection are plain expressions and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gapledger.sources import xlsx
from gapledger.sources.aliases import Aliases, renamed
from gapledger.sources.loads import UNLIMITED_FILE_AGE_OPTIONS
from gapledger.sources.tables import find_table
from gapledger.spec import FEEDS
from gapledger.storage.location import Location
from gapledger.storage.workspace import read_folders, new_scratch_folder

UPLOAD_SCHEMA = (
    "workbook_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, file_bytes BINARY"
)
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
MAPPING_SHEET = "mapping"

_KNOWN_SHEETS = (MAPPING_SHEET, *(feed.name for feed in FEEDS))
_XLSX_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": FILE_SCHEMA,
    "pathGlobFilter": "[!._]*.[xX][lL][sS][xX]",
}
_CHUNK_SCHEMA = """
    workbook_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, headers MAP<STRING, ARRAY<STRING>>,
    sheet_name STRING, sheet_rows ARRAY<STRUCT<row_num: INT, cells: MAP<INT, STRING>>>"""
_ROWS_PER_CHUNK = 2_000
_CHUNKS_PER_BATCH = 64


def read_uploads(
    spark: SparkSession, source: str, *, id_by_path: bool = False
) -> DataFrame:
    """Read the directory's `workbook_files` table, falling back to all of its .xlsx files.

    A file's ID is a hash of its path and modification time, so an overwritten file is a new upload. With
    `id_by_path`, only the path is hashed and the ID stays stable.
    """
    uploads_df = find_table(spark, source, "workbook_files")
    if uploads_df is None:
        visible_df = _as_uploads(
            spark.read.load(str(source), **_XLSX_READ_OPTIONS), id_by_path
        )
        uploads_df = visible_df.union(
            read_skipped_uploads(Location(spark, str(source)), id_by_path=id_by_path)
        )
    return uploads_df.to(StructType.fromDDL(UPLOAD_SCHEMA))


def stream_uploads(spark: SparkSession, source: str, **options: object) -> DataFrame:
    """Stream .xlsx files as they arrive in a directory. The caller must add those from `read_skipped_uploads`."""
    return _as_uploads(
        spark.readStream.load(
            str(source), **_XLSX_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS, **options
        )
    )


def read_skipped_uploads(
    source_dir: Location, seen_df: DataFrame | None = None, *, id_by_path: bool = False
) -> DataFrame:
    """Read the .xlsx files that Spark's file source skips, excluding any whose `workbook_id` is in `seen_df`.

    Empty files are returned with null `file_bytes`. Hidden files, whose names start with `_` or `.`, are
    copied to a scratch directory under visible names and read from there.
    """
    spark = source_dir.spark
    staging_dir = new_scratch_folder(source_dir.spark)
    skipped_files = [
        metadata
        for metadata in source_dir.files()
        if metadata.file.name.lower().endswith(".xlsx")
        and (metadata.size == 0 or metadata.file.name.startswith(("_", ".")))
    ]
    if not skipped_files:
        return read_folders(spark, UPLOAD_SCHEMA, [])
    file_rows = [
        (index, metadata.file.path, metadata.changed_at)
        for index, metadata in enumerate(skipped_files)
    ]
    files_df = spark.createDataFrame(
        file_rows, "number INT, path STRING, changed_at BIGINT"
    )
    files_df = files_df.withColumn("modificationTime", F.timestamp_millis("changed_at"))
    if seen_df is not None:
        files_df = files_df.join(
            seen_df, _derive_workbook_id(id_by_path) == seen_df["workbook_id"], "anti"
        )
    staging_dir.make_folder()
    for (file_index,) in files_df.select("number").collect():
        skipped_files[file_index].file.copy_to(staging_dir / f"{file_index}.xlsx")
    file_index = r"int(regexp_extract(path, r'(\d+)\.xlsx$')) AS number"
    contents_df = spark.read.load(staging_dir.path, **_XLSX_READ_OPTIONS).selectExpr(
        file_index, "content"
    )
    return _as_uploads(files_df.join(contents_df, "number", "left"), id_by_path)


def parse_workbooks(
    uploads_df: DataFrame, *, headers_only: bool = False, aliases: Aliases | None = None
) -> DataFrame:
    """Parse each upload into a metadata record (null `sheet_name`) and chunks of data rows for each known sheet.

    `headers` holds row 1 of each known sheet in the workbook, and is null if the file is unreadable.
    Sheet names and headers are standardized using `aliases`, which defaults to the session's aliases.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    parser = _WorkbookParser(
        to_arrow_schema(schema),
        aliases or Aliases.of(uploads_df.sparkSession),
        headers_only,
    )

    # Parsing costs far more than shuffling the bytes, so repartition inputs with few files to use all cores.
    parallelism = uploads_df.sparkSession.sparkContext.defaultParallelism
    if len(uploads_df.inputFiles()) < parallelism:
        uploads_df = uploads_df.repartition(parallelism, F.col("workbook_id"))
    return uploads_df.mapInArrow(parser.batches, schema)


def _derive_workbook_id(id_by_path: bool) -> Column:
    return F.xxhash64("path") if id_by_path else F.xxhash64("path", "modificationTime")


def _as_uploads(files_df: DataFrame, id_by_path: bool = False) -> DataFrame:
    return files_df.withColumn(
        "workbook_id", _derive_workbook_id(id_by_path)
    ).selectExpr(
        "workbook_id",
        "substring_index(path, '/', -1) AS file_name",
        "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS uploaded_at",
        "content AS file_bytes",
    )


@dataclass(frozen=True)
class _WorkbookParser:
    """Executor-side implementation of `parse_workbooks`."""

    schema: pa.Schema
    aliases: Aliases
    headers_only: bool

    def batches(
        self, upload_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in upload_batches
            for upload in batch.to_pylist()
            for chunk in self._pieces(upload)
        )
        field_index = self.schema.get_field_index("sheet_rows")
        while batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
            metadata_records, sheet_rows = zip(*batch)
            metadata_batch = pa.RecordBatch.from_pylist(
                list(metadata_records), self.schema
            )
            yield metadata_batch.set_column(
                field_index, self.schema[field_index], pa.concat_arrays(sheet_rows)
            )

    def _pieces(
        self, upload: Mapping[str, Any]
    ) -> Iterator[tuple[dict[str, Any], pa.Array]]:
        """Yield the metadata columns and an Arrow array of rows for each chunk of an upload."""
        rename_sheets = partial(renamed, aliases=self.aliases.tables)
        parsed = xlsx.read_sheets(
            upload["file_bytes"], _KNOWN_SHEETS, self._sheet, rename_sheets
        )
        sheets = parsed or {}

        metadata = {
            column: upload[column]
            for column in ("workbook_id", "file_name", "uploaded_at")
        }
        metadata["headers"] = (
            None
            if parsed is None
            else [(name, headers) for name, (headers, _) in sheets.items()]
        )
        yield metadata, self._packed({})
        for name, (_, chunks) in sheets.items():
            for chunk in chunks:
                yield {**metadata, "sheet_name": name}, chunk

    def _sheet(
        self, rows: Iterator[xlsx.Row]
    ) -> tuple[list[str | None], list[pa.Array]]:
        """Return a sheet's headers and data rows, converting rows to Arrow in chunks to reduce memory usage."""
        header_row, chunks = {}, []
        while chunk := dict(islice(rows, _ROWS_PER_CHUNK)):
            header_row |= chunk.pop(1, {})
            if chunk and not self.headers_only:
                chunks.append(self._packed(chunk))
        headers = [
            header_row.get(col_num)
            for col_num in range(1, max(header_row, default=0) + 1)
        ]
        return renamed(headers, self.aliases.headers), chunks

    def _packed(self, rows: Mapping[int, Mapping[int, str]]) -> pa.Array:
        structs = [
            {"row_num": row_num, "cells": list(cells.items())}
            for row_num, cells in rows.items()
        ]
        return pa.array([structs], self.schema.field("sheet_rows").type)
