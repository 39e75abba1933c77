"""Export one partner-facing CSV file per group, with its applicable columns, readable headers and a grand total.

Groups with the same feed blocks have the same columns, so there are at most seven layouts regardless of group count.
Each file is written by one task, whose sort spills to disk for large groups. On a mounted filesystem, tasks access
files directly, so the driver neither moves nor lists them. Other locations use Spark's CSV writer and reader.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gapledger.functions.headers import TOTAL_LABEL, readable
from gapledger.functions.labels import safe_folder_name
from gapledger.operators.frames import union_by_name
from gapledger.operators.report import (
    REPORT_COLUMNS,
    is_shown,
    get_applicable_columns,
    with_blocks,
)
from gapledger.publishing import handover_files
from gapledger.sources.csv_files import read_csv, write_csv
from gapledger.spec import (
    DAY,
    FEEDS,
    GAP_NAMES,
    GROUP_COLUMNS,
    METRICS,
    build_columns_ddl,
)
from gapledger.storage.location import Location
from gapledger.storage.workspace import read_folders, run_concurrently, written

_GROUP_FOLDER_COLUMN = "group_folder"
_MIN_FILES_PER_TASK = 100
_MAX_FILES_PER_TASK = 10_000
_NUMERIC_COLUMNS = (*METRICS, *GAP_NAMES)
_CONTROL_TOTALS_SCHEMA = f"""
    {build_columns_ddl(GROUP_COLUMNS, "STRING")}, col_num INT, header_text STRING, n_filled BIGINT, first_text STRING,
    total_text STRING, total_number DOUBLE, abs_sum DOUBLE"""


def write_group_files(
    report: DataFrame, absent_counts: Collection[str], folder: Location
) -> None:
    """Write `<layout>/group_folder=<name>/*.csv`, and an `index` with each group's exact key, layout and folder."""
    rows = with_blocks(report, absent_counts).withColumns(
        {
            "layout": F.concat_ws(
                "_", *(F.when(F.col(feed.block), feed.name) for feed in FEEDS)
            ),
            _GROUP_FOLDER_COLUMN: safe_folder_name("group_level || ' ' || group_key"),
        }
    )
    index = rows.where("row_type = 'total'").select(
        *GROUP_COLUMNS,
        "layout",
        _GROUP_FOLDER_COLUMN,
        get_applicable_columns().alias("columns"),
    )
    index = written(index, (folder / "index").path)
    if root := folder.mounted_path():
        _write_lines(rows, root)
        return
    write_jobs = []
    for layout, columns, _ in _collect_layouts(index):
        sorted_rows = (
            rows.where(F.col("layout") == layout)
            .repartition(_GROUP_FOLDER_COLUMN)
            .sortWithinPartitions(_GROUP_FOLDER_COLUMN, "row_pos")
        )
        formatted_rows = sorted_rows.select(
            _GROUP_FOLDER_COLUMN,
            *(_format_cell(column).alias(readable(column)) for column in columns),
        )
        write_jobs.append(
            partial(
                write_csv,
                formatted_rows,
                (folder / layout).path,
                [_GROUP_FOLDER_COLUMN],
            )
        )
    run_concurrently(folder.spark, *write_jobs)


def compute_control_totals(folder: Location) -> DataFrame:
    """Read the exported files and return control totals that recipients can verify, one row per group and column.

    `n_filled` counts the non-empty detail cells. Text columns report their first and last values. Numeric columns
    report their grand total and the sum of the absolute values of their detail cells.
    """
    index = folder.spark.read.parquet((folder / "index").path)
    layout_totals = []
    for layout, columns, n_files in _collect_layouts(index):
        files = index.where(F.col("layout") == layout)
        layout_totals.append(
            _merge_partial_totals(
                files,
                _read_partial_totals(folder, layout, files, n_files, columns),
                columns,
            )
        )
    return (
        union_by_name(layout_totals)
        if layout_totals
        else read_folders(folder.spark, _CONTROL_TOTALS_SCHEMA, [])
    )


def _collect_layouts(index: DataFrame) -> list[tuple[str, list[str], int]]:
    return index.groupBy("layout", "columns").count().orderBy(F.desc("count")).collect()


def _build_report_path() -> Column:
    return F.expr(
        f"concat(layout, '/{_GROUP_FOLDER_COLUMN}=', {_GROUP_FOLDER_COLUMN}, '/report.csv')"
    )


def _write_lines(rows: DataFrame, root: str) -> None:
    """Write rows as CSV lines. The report is stored sorted, so only groups spanning batches or tasks need a shuffle."""

    def build_visible_cells(formatter: Callable[[str], Column | str]) -> list[Column]:
        return [
            F.when(F.expr(is_shown(column)), formatter(column))
            for column in REPORT_COLUMNS
        ]

    is_first = F.col("row_pos") == 1
    newline = F.lit("\n")
    # `array_compact` stops Spark's codegen from emitting this projection as one method too large for the JVM to compile.
    header = F.concat(
        F.array_join(F.array_compact(F.array(*build_visible_cells(readable))), ","),
        newline,
    )
    lines = rows.select(
        *GROUP_COLUMNS,
        "row_pos",
        F.expr("row_type = 'total' AS is_total"),
        F.when(is_first, _build_report_path()).alias("path"),
        F.concat(
            F.when(is_first, header).otherwise(""),
            F.concat_ws(",", *build_visible_cells(_format_csv_cell)),
            newline,
        ).alias("line"),
    )
    schema = lines.schema.toNullable()
    remaining_lines = lines.mapInArrow(
        partial(handover_files.write_whole_groups, root), schema
    )
    sorted_lines = remaining_lines.repartition(*GROUP_COLUMNS).sortWithinPartitions(
        *GROUP_COLUMNS, "row_pos"
    )
    pending_writes = sorted_lines.mapInArrow(
        partial(handover_files.write_sorted_groups, root), schema
    )
    pending_writes.write.format("noop").mode("append").save()


def _format_cell(column: str) -> Column:
    if column == DAY:
        return F.expr(f"coalesce(string({DAY}), '{TOTAL_LABEL}')")
    if column in _NUMERIC_COLUMNS:
        is_integer = f"{column} = rint({column}) AND abs({column}) < 1e15"
        return F.expr(f"if({is_integer}, string(bigint({column})), string({column}))")
    return F.col(column)


def _format_csv_cell(column: str) -> Column:
    cell = _format_cell(column)
    if column != DAY and column not in _NUMERIC_COLUMNS:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        cell = F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)
    return F.coalesce(cell, F.lit(""))


def _split_text_and_numeric_columns(columns: Sequence[str]) -> list[list[str]]:
    return [
        [name for name in columns if (name in _NUMERIC_COLUMNS) == is_numeric]
        for is_numeric in (False, True)
    ]


def _read_partial_totals(
    folder: Location,
    layout: str,
    files: DataFrame,
    n_files: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return the first row, last row and detail counts and sums of each file chunk. `line` gives the chunk order."""
    text_columns, numeric_columns = _split_text_and_numeric_columns(columns)
    column_types = {
        name: "DOUBLE" if name in numeric_columns else "STRING" for name in columns
    }
    if root := folder.mounted_path():
        schema = f"""{_GROUP_FOLDER_COLUMN} STRING, line BIGINT, top STRUCT<{build_columns_ddl(text_columns, "STRING")}>,
            bottom STRUCT<{", ".join(map(" ".join, column_types.items()))}>"""
        schema += "".join(
            [
                *(f", n_{name} BIGINT" for name in columns),
                *(f", sum_{name} DOUBLE" for name in numeric_columns),
            ]
        )
        parallelism = folder.spark.sparkContext.defaultParallelism
        n_tasks = max(
            math.ceil(n_files / _MAX_FILES_PER_TASK),
            min(math.ceil(n_files / _MIN_FILES_PER_TASK), parallelism),
        )
        paths = files.select(
            _GROUP_FOLDER_COLUMN, _build_report_path().alias("path")
        ).repartition(n_tasks, _GROUP_FOLDER_COLUMN)
        return paths.mapInArrow(
            partial(handover_files.tallies, root, columns, numeric_columns), schema
        )

    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*map(readable, columns), _GROUP_FOLDER_COLUMN)
        ]
    )
    is_detail = f"{DAY} <> '{TOTAL_LABEL}'"
    return (
        read_csv(folder.spark, (folder / layout).path, schema)
        .toDF(*columns, _GROUP_FOLDER_COLUMN)
        .selectExpr(
            _GROUP_FOLDER_COLUMN,
            "monotonically_increasing_id() AS line",
            f"struct({', '.join(text_columns)}) AS top",
            f"struct({', '.join(columns)}) AS bottom",
            *(
                f"bigint({is_detail} AND {name} IS NOT NULL) AS n_{name}"
                for name in columns
            ),
            *(
                f"if({is_detail}, abs(double({name})), 0) AS sum_{name}"
                for name in numeric_columns
            ),
        )
    )


def _merge_partial_totals(
    files: DataFrame, partial_totals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    text_columns, numeric_columns = _split_text_and_numeric_columns(columns)

    def build_totals_struct(position: int, name: str) -> str:
        text_exprs = (
            (f"top.{name}", f"bottom.{name}")
            if name in text_columns
            else ("string(NULL)",) * 2
        )
        numeric_exprs = (
            (f"double(bottom.{name})", f"sum_{name}")
            if name in numeric_columns
            else ("double(NULL)",) * 2
        )
        return f"""struct({position} AS col_num, '{readable(name)}' AS header_text, n_{name} AS n_filled,
            {text_exprs[0]} AS first_text, {text_exprs[1]} AS total_text, {numeric_exprs[0]} AS total_number, {numeric_exprs[1]} AS abs_sum)"""

    return (
        partial_totals.groupBy(_GROUP_FOLDER_COLUMN)
        .agg(
            F.min_by("top", "line").alias("top"),
            F.max_by("bottom", "line").alias("bottom"),
            *(F.expr(f"coalesce(sum(n_{name}), 0) AS n_{name}") for name in columns),
            *(
                F.expr(f"coalesce(sum(sum_{name}), 0) AS sum_{name}")
                for name in numeric_columns
            ),
        )
        .join(files, _GROUP_FOLDER_COLUMN)
        .selectExpr(
            *GROUP_COLUMNS,
            f"inline(array({', '.join(build_totals_struct(*column) for column in enumerate(columns, 1))}))",
        )
    )
