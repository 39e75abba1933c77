"""Write small input tables, query them in DuckDB and compare results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gapledger.definitions import read_definition_sql
from gapledger.spec import FEEDS, ID_COLUMNS, SERVER

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, _TEXT) for name in names]


SCHEMAS = {
    "id_mapping": [("row_ord", _LONG), *_string_fields(*ID_COLUMNS, "remark")],
    **{
        f"{feed.name}_feed": [
            ("row_ord", _LONG),
            *_string_fields(*feed.cells, "remark"),
            ("received_at", _TIME),
        ]
        for feed in FEEDS
    },
    "tracker_feed": [
        ("counted_at", _TIME),
        ("tracker", _TEXT),
        ("server_id", pa.float64()),
        ("server_impressions", _LONG),
        ("server_clicks", _LONG),
    ],
    "server_corrections": [
        ("correction_id", _LONG),
        *_string_fields(*SERVER.cells),
        ("issued_at", _TIME),
    ],
    "mapping_edits": [
        ("edit_id", _LONG),
        ("row_ord", _LONG),
        *_string_fields("edit_kind", *ID_COLUMNS),
        ("edited_at", _TIME),
    ],
    "gap_rules": [
        ("rule_id", _LONG),
        *_string_fields("base_metric", "other_metric"),
        ("limit_pct", pa.float64()),
    ],
    "workbook_files": [
        ("workbook_id", _LONG),
        ("file_name", _TEXT),
        ("uploaded_at", _TIME),
        ("file_bytes", pa.binary()),
    ],
}


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty, and short rows are padded with nulls."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_feed_rows(
    *rows: Sequence, received_at: datetime = datetime(2026, 1, 10)
) -> list[tuple]:
    """Build complete feed rows from date, ID and count cells."""
    string_rows = (
        [None if cell is None else str(cell) for cell in row] for row in rows
    )
    return [
        (row_ord, *row, None, received_at) for row_ord, row in enumerate(string_rows, 1)
    ]


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def query_definitions(input_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a query against the CTEs that define the feeds, the groups, and their daily and total metrics."""
    return connect_duckdb(input_dir).sql(
        f"WITH {read_definition_sql('reconciled')} {query}"
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""

    def sort_key(row: tuple) -> list[str]:
        return ["" if isinstance(value, float) else repr(value) for value in row]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    job_name: str, result_df: DataFrame, input_dir: str
) -> None:
    """Assert that the result has the same columns and rows as the job's SQL definition."""
    expected = connect_duckdb(input_dir).sql(read_definition_sql(job_name))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_rows(result_df), expected.fetchall())
