"""Write an .xlsx report for each accepted upload, with its warnings, one sheet per group and a summary.

Spark formats and sorts the rows of all reports together, so each task only has to serialize its workbooks in turn.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gapledger.functions.headers import TOTAL_LABEL, readable
from gapledger.operators.frames import union_by_name
from gapledger.operators.report import (
    REPORT_COLUMNS,
    get_dependent_columns,
    is_shown,
    with_blocks,
)
from gapledger.publishing import xlsx_writer
from gapledger.sources import xlsx
from gapledger.sources.workbooks import FILE_SCHEMA
from gapledger.spec import DAY, STUDIO
from gapledger.storage.location import Location
from gapledger.storage.task_files import write_file_atomically

_WARNINGS, _GROUPS, _SUMMARY = range(3)
_SHEET_KEY = ("workbook_id", "section", "sheet_name", "sheet_level")
_CELL_SCHEMA = """
    workbook_id BIGINT, sheet_num INT, row_num INT, col_num INT, sheet_name STRING, cell_text STRING,
    cell_number DOUBLE"""
_LINE_END = "\n"
_WORKBOOK_SCHEMA = "workbook_id BIGINT, content BINARY"
_WORKBOOKS_PER_TASK = 1_000
_CELLS_PER_BATCH = 100_000


def write_books(
    accepted: DataFrame,
    report: DataFrame,
    summary: DataFrame,
    warnings: DataFrame | None,
    stamp: str,
    folder: Location,
) -> None:
    """Write `workbook_id=<ID>/report_<stamp>.xlsx` for each accepted `workbook_id`.

    On a mounted file system, tasks write their files directly. Otherwise Spark's text writer writes each file as
    a single record, with the line separator serving as the ZIP archive comment, and the driver renames the part files.
    """
    sheets = [
        *_build_group_rows(report),
        *_build_summary_rows(summary, accepted),
        *(_build_warning_rows(warnings) if warnings else ()),
    ]
    rows = union_by_name(sheets).repartition(
        _estimate_partition_count(accepted), "workbook_id"
    )
    rows = rows.sortWithinPartitions(*_SHEET_KEY, "row_pos", "row_key").select(
        *_SHEET_KEY, "cells"
    )
    if root := folder.mounted_path():
        rows.mapInArrow(
            partial(_save_workbooks, root, stamp), _WORKBOOK_SCHEMA
        ).write.format("noop").mode("append").save()
        folder.make_folder()
        return
    lines = rows.mapInArrow(_encode_workbooks_as_lines, _WORKBOOK_SCHEMA).selectExpr(
        "workbook_id", "string(content)"
    )
    lines.write.partitionBy("workbook_id").text(
        folder.path, compression="none", lineSep=_LINE_END
    )
    for file in folder.matching("*/part-*"):
        file.move_to(file.parent / f"report_{stamp}.xlsx")


def read_report_workbooks(folder: Location, accepted: DataFrame) -> DataFrame:
    """Read the non-empty, non-header cells of each `accepted` workbook's report as `cell_text` or `cell_number`."""
    schema = StructType.fromDDL(_CELL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    root = folder.mounted_path()

    def extract_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            if root:
                (path,) = Path(root, f"workbook_id={file['workbook_id']}").glob(
                    "*.xlsx"
                )
                file["content"] = path.read_bytes()
            yield from _iter_cell_batches(
                file["workbook_id"], file["content"], arrow_schema
            )

    if root:
        files = accepted.select("workbook_id").repartition(
            _estimate_partition_count(accepted), "workbook_id"
        )
    else:
        files = folder.spark.read.load(
            folder.path, "binaryFile", FILE_SCHEMA, recursiveFileLookup=True
        )
        files = files.selectExpr(
            "bigint(regexp_extract(path, '=([^/=]+)/[^/]+$')) AS workbook_id", "content"
        )
    return files.mapInArrow(extract_cells, schema)


def _estimate_partition_count(workbooks: DataFrame) -> int:
    n_workbooks = workbooks.count()
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    return max(
        min(
            n_workbooks,
            parallelism * math.ceil(n_workbooks / parallelism / _WORKBOOKS_PER_TASK),
        ),
        1,
    )


def _build_warning_rows(warnings: DataFrame) -> list[DataFrame]:
    rows = warnings.selectExpr("*", "1L AS row_pos", "array(creative_id) AS row_key")
    sheet_key_exprs = [f"{_WARNINGS} AS section", "'Mapping_Warnings' AS sheet_name"]
    return _build_sheet_rows(
        warnings.select("workbook_id").distinct(),
        rows,
        sheet_key_exprs,
        warnings.columns[1:],
        lambda _: "true",
    )


def _build_group_rows(report: DataFrame) -> list[DataFrame]:
    rows = with_blocks(report).withColumn(
        DAY, F.expr(f"coalesce(string({DAY}), '{TOTAL_LABEL}')")
    )
    sheet_key_exprs = [
        f"{_GROUPS} AS section",
        "'Group_' || group_key AS sheet_name",
        "group_level AS sheet_level",
    ]
    return _build_sheet_rows(
        rows.where("row_type = 'total'"),
        rows,
        sheet_key_exprs,
        REPORT_COLUMNS,
        is_shown,
    )


def _build_summary_rows(summary: DataFrame, accepted: DataFrame) -> list[DataFrame]:
    def visibility_expr(column: str) -> str:
        return (
            "studio_present IS NOT NULL"
            if column in get_dependent_columns(STUDIO)
            else "true"
        )

    sheets = (
        union_by_name([accepted, summary])
        .groupBy("workbook_id")
        .agg(F.expr("max(studio_present) AS studio_present"))
    )
    rows = summary.selectExpr(
        "*", "1L AS row_pos", "array(group_key, group_level) AS row_key"
    )
    return _build_sheet_rows(
        sheets,
        rows,
        [f"{_SUMMARY} AS section", "'Summary' AS sheet_name"],
        summary.columns[1:],
        visibility_expr,
    )


def _build_sheet_rows(
    sheets: DataFrame,
    rows: DataFrame,
    sheet_key_exprs: Sequence[str],
    columns: Sequence[str],
    visibility_expr: Callable[[str], str],
) -> list[DataFrame]:
    """Build one header row per row of `sheets`, plus the data rows, with the visible columns in a `cells` array."""
    dtypes = dict(rows.dtypes)

    def build_cell_struct(value: str, dtype: str) -> str:
        text, flag = (
            value if dtype == field_type else "NULL"
            for field_type in ("string", "boolean")
        )
        number = "NULL" if dtype in ("string", "boolean") else value
        return f"struct(string({text}) AS text, double({number}) AS number, boolean({flag}) AS flag)"

    def build_cell_array(values: Iterable[str]) -> Column:
        entries = ", ".join(
            f"if({visibility_expr(column)}, {value}, NULL)"
            for column, value in zip(columns, values)
        )
        return F.expr(f"array_compact(array({entries})) AS cells")

    sheet_key = ["workbook_id", *map(F.expr, sheet_key_exprs)]
    sort_columns = [name for name in ("row_pos", "row_key") if name in dtypes]
    return [
        sheets.select(
            *sheet_key,
            build_cell_array(
                build_cell_struct(f"'{readable(column)}'", "string")
                for column in columns
            ),
        ),
        rows.select(
            *sheet_key,
            *sort_columns,
            build_cell_array(
                build_cell_struct(column, dtypes[column]) for column in columns
            ),
        ),
    ]


def _iter_rows(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, str, str | None, list[xlsx_writer.Cell]]]:
    """Iterate over the rows as (workbook ID, sheet name, sheet level, Python cell values) tuples."""
    cells = batch["cells"].flatten()
    values = np.full(len(cells), None, object)
    for field in cells.flatten():
        values[field.is_valid().to_numpy(zero_copy_only=False)] = (
            field.drop_null().to_numpy(zero_copy_only=False)
        )
    values, offsets = values.tolist(), batch["cells"].offsets.to_numpy()
    rows = (
        values[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
    )
    return zip(
        *(
            batch[name].to_pylist()
            for name in ("workbook_id", "sheet_name", "sheet_level")
        ),
        rows,
    )


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    rows = (row for batch in filter(len, batches) for row in _iter_rows(batch))
    for workbook_id, workbook_rows in groupby(rows, itemgetter(0)):
        sheets = (
            (name, map(itemgetter(3), sheet_rows))
            for (name, _), sheet_rows in groupby(workbook_rows, itemgetter(1, 2))
        )
        yield workbook_id, xlsx_writer.serialize_workbook(sheets, _LINE_END.encode())


def _save_workbooks(
    root: str, stamp: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for workbook_id, content in _packed(batches):
        write_file_atomically(
            f"{root}/workbook_id={workbook_id}/report_{stamp}.xlsx", [content]
        )
    yield from ()


def _encode_workbooks_as_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for workbook_id, content in _packed(batches):
        yield pa.record_batch(
            {"workbook_id": [workbook_id], "content": [content[: -len(_LINE_END)]]}
        )


def _iter_cell_batches(
    workbook_id: int, content: bytes, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    row_metadata, col_nums, values = [], [], []
    for sheet_num, (sheet_name, rows) in enumerate(xlsx.read_values(content), 1):
        for row_num, row in rows:
            if row_num > 1:
                row_metadata.append(
                    (workbook_id, sheet_num, row_num, sheet_name, len(row))
                )
                col_nums += row
                values += row.values()
            if len(values) >= _CELLS_PER_BATCH:
                yield _build_cell_batch(row_metadata, col_nums, values, schema)
                row_metadata, col_nums, values = [], [], []
    if row_metadata:
        yield _build_cell_batch(row_metadata, col_nums, values, schema)


def _build_cell_batch(
    row_metadata: Sequence[tuple],
    col_nums: Sequence[int],
    values: Sequence[str | float],
    schema: pa.Schema,
) -> pa.RecordBatch:
    *metadata_columns, cell_counts = zip(*row_metadata)
    row_indices = np.repeat(np.arange(len(cell_counts)), cell_counts)
    *position_columns, sheet_names = (
        pa.array(column).take(row_indices) for column in metadata_columns
    )
    texts = [value if isinstance(value, str) else None for value in values]
    numbers = [value if text is None else None for value, text in zip(values, texts)]
    return pa.record_batch(
        [*position_columns, col_nums, sheet_names, texts, numbers], schema=schema
    )
