"""Validate the sheets and headers of extracted workbook chunks and select their columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import sum_columns
from gapledger.operators.alignment import Alignment
from gapledger.operators.feeds import parsed_rows, summed
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.mapping import FIRST_ROW_SQL, with_clean_ids, with_group
from gapledger.sources.workbooks import MAPPING_SHEET
from gapledger.spec import (
    DATE_HEADER,
    DAY,
    FEED_BY_METRIC,
    FEEDS,
    FEEDS_BOTTOM_UP,
    ID_COLUMNS,
    OPTIONAL_COUNTS,
    Feed,
)

WORKBOOK_KEY = ("workbook_id",)

# Feed sheets share a generic schema until aggregation, so all three can be parsed in a single pass.
_COUNT_SLOTS = [
    f"count_{index}" for index in range(max(len(feed.counts) for feed in FEEDS))
]
_GENERIC_FEED = Feed(
    name="any",
    level="feed",
    id_header="",
    lead=_COUNT_SLOTS[0],
    count_headers=dict.fromkeys(_COUNT_SLOTS, ""),
)

_SUPPLIED_FLAGS = [feed.supplied for feed in FEEDS]


def cells(chunks_df: DataFrame) -> DataFrame:
    """Return every cell below the header row of each readable workbook, with its position and column header."""
    return (
        chunks_df.selectExpr(
            "workbook_id",
            "sheet_name",
            "headers[sheet_name] AS header",
            "inline(sheet_rows)",
        )
        .selectExpr("*", "explode(cells) AS (col_num, cell_text)")
        .selectExpr(
            "workbook_id",
            "sheet_name",
            "row_num",
            "col_num",
            "get(header, col_num - 1) AS header_text",
            "cell_text",
        )
    )


def get_column_presence(chunks_df: DataFrame) -> DataFrame:
    """Report whether the sheet, date column and count columns exist for each readable workbook and feed."""

    def presence_struct_sql(feed: Feed) -> str:
        field_exprs = {
            "date_col_num": f"int({_date_position_sql(feed)})",
            "date_by_name": f"{_header_position_sql(feed.name, DATE_HEADER)} > 0",
            "present_metrics": f"array_join({_matching_counts_sql(feed.counts, '> 0')}, ',')",
            "missing_metrics": f"array_join({_matching_counts_sql(feed.counts, '= 0')}, ',')",
        }
        has_sheet = _has_sheet_sql(feed.name)
        fields = ", ".join(
            f"if({has_sheet}, {expr}, NULL) AS {name}"
            for name, expr in field_exprs.items()
        )
        return f"struct('{feed.name}' AS feed, {has_sheet} AS supplied, {fields})"

    metadata_df = chunks_df.where("sheet_name IS NULL AND headers IS NOT NULL")
    return metadata_df.selectExpr(
        "workbook_id", f"inline(array({', '.join(map(presence_struct_sql, FEEDS))}))"
    )


def flatten_records(chunks_df: DataFrame) -> DataFrame:
    """Flatten workbook chunks into one table for all downstream steps, so each file is extracted only once.

    The result has one metadata row with a null `sheet_name` per workbook, and one row of raw cells per sheet
    row of each valid workbook. Column positions are resolved once per chunk rather than once per row.
    """
    position_exprs = {
        DAY: _case_by_feed_sql(_date_position_sql),
        "feed_id": _case_by_feed_sql(
            lambda feed: _header_position_sql(feed.name, feed.id_header)
        ),
        **{slot: _slot_position_sql(index) for index, slot in enumerate(_COUNT_SLOTS)},
        **{
            feed.id_column: f"if(sheet_name = '{MAPPING_SHEET}', {_header_position_sql(MAPPING_SHEET, feed.id_header)}, 0)"
            for feed in FEEDS
        },
    }
    metadata_exprs = {
        "finding": _first_violation_sql(),
        "absent_counts": f"array_compact({_matching_counts_sql(OPTIONAL_COUNTS, '= 0')})",
        **{feed.supplied: _has_sheet_sql(feed.name) for feed in FEEDS},
    }
    upload_columns = ["workbook_id", "file_name", "uploaded_at", "sheet_name"]
    with_positions_df = chunks_df.selectExpr(
        *upload_columns,
        "sheet_rows",
        *(f"{expr} AS {name}" for name, expr in metadata_exprs.items()),
        *(f"int({position}) AS {name}" for name, position in position_exprs.items()),
    )
    return (
        with_positions_df.where("sheet_name IS NULL OR finding.verdict = 'ok'")
        .selectExpr("*", "inline_outer(sheet_rows)")
        .selectExpr(
            *upload_columns,
            *metadata_exprs,
            "bigint(row_num) AS row_ord",
            *(f"cells[{name}] AS {name}" for name in position_exprs),
        )
    )


def verdicts(records_df: DataFrame) -> DataFrame:
    """Return each workbook's validation result: `ok` or the first rule it violates."""
    return records_df.where("sheet_name IS NULL").select(
        "workbook_id", "file_name", "finding.*"
    )


def absent_counts(records_df: DataFrame) -> DataFrame:
    """Return one row per workbook, listing its missing optional count columns in `absent_counts`."""
    return records_df.where("sheet_name IS NULL").select("workbook_id", "absent_counts")


def aggregate_records(records_df: DataFrame, by: Sequence[str] = (DAY,)) -> DataFrame:
    """Clean the record IDs and sum valid feed rows by workbook, feed, ID and the `by` columns.

    All three feeds are parsed and aggregated in the extraction pass, so only this small result needs materializing.
    """
    is_feed = F.coalesce(
        F.col("sheet_name").isin([feed.name for feed in FEEDS]), F.lit(False)
    )
    parsed_df = with_clean_ids(parsed_rows(records_df, _GENERIC_FEED)).withColumn(
        "row_ord", F.when(~is_feed, F.col("row_ord"))
    )
    return (
        parsed_df.where(~is_feed | F.expr(f"feed_id IS NOT NULL AND {DAY} IS NOT NULL"))
        .groupBy(
            *(
                column
                for column in records_df.columns
                if column not in (DAY, *_COUNT_SLOTS)
            ),
            *by,
        )
        .agg(*sum_columns(_COUNT_SLOTS))
    )


def aggregate_daily_counts(records_df: DataFrame) -> DataFrame:
    """Sum counts by valid workbook, feed, ID and day. Count columns belonging to other feeds are null."""
    feed_rows_df = records_df.where(
        F.col("sheet_name").isin([feed.name for feed in FEEDS])
    )
    count_exprs = [
        f"if(sheet_name = '{feed.name}', {slot}, NULL) AS {count}"
        for feed in FEEDS
        for slot, count in zip(_COUNT_SLOTS, feed.counts)
    ]
    return summed(
        feed_rows_df, _GENERIC_FEED, ["workbook_id", "uploaded_at", "sheet_name", DAY]
    ).selectExpr(
        "workbook_id",
        "uploaded_at",
        "sheet_name AS feed",
        "feed_id",
        DAY,
        "n_rows",
        *count_exprs,
    )


def build_alignment(aggregated_df: DataFrame) -> Alignment:
    """Reconcile each valid workbook independently in one plan. Scans the `aggregate_records` output several times."""
    by = tuple(column for column in aggregated_df.columns if column == DAY)
    id_sums = {
        feed: aggregated_df.where(f"sheet_name = '{feed.name}'").selectExpr(
            "workbook_id",
            *by,
            f"feed_id AS {feed.id_column}",
            *(f"{slot} AS {count}" for slot, count in zip(_COUNT_SLOTS, feed.counts)),
        )
        for feed in FEEDS
    }
    return Alignment(
        Hierarchy.resolve(with_group(_get_mapping_rows(aggregated_df)), WORKBOOK_KEY),
        id_sums,
        by,
    )


def find_mapping_drift(records_df: DataFrame) -> DataFrame:
    """Return creatives whose first-listed parent IDs differ across workbooks, with the latest workbook's parent IDs."""
    return (
        with_clean_ids(_get_mapping_rows(records_df))
        .where("creative_id IS NOT NULL")
        .groupBy("creative_id", "uploaded_at", "workbook_id")
        .agg(F.expr(f"{FIRST_ROW_SQL} AS first_row"))
        .groupBy("creative_id", "first_row.studio_id", "first_row.server_id")
        .agg(
            F.expr("count(*) AS n_workbooks"),
            F.expr("max(struct(uploaded_at, workbook_id)) AS upload"),
        )
        .groupBy("creative_id")
        .agg(
            F.expr("sum(n_workbooks) AS n_workbooks"),
            F.expr("count(*) AS n_variants"),
            F.expr(
                "max_by(struct(upload.workbook_id AS latest_workbook_id, studio_id, server_id), upload) AS latest"
            ),
        )
        .where("n_variants > 1")
        .select("creative_id", "n_workbooks", "n_variants", "latest.*")
    )


def _get_mapping_rows(records_df: DataFrame) -> DataFrame:
    """Return the mapping rows of all valid workbooks, with flags indicating which feed sheets are present."""
    mapping_df = records_df.where(f"sheet_name = '{MAPPING_SHEET}'")
    return mapping_df.select(
        "workbook_id", "uploaded_at", "row_ord", *ID_COLUMNS, *_SUPPLIED_FLAGS
    )


def _has_sheet_sql(sheet: str) -> str:
    return f"(headers['{sheet}'] IS NOT NULL)"


def _header_position_sql(sheet: str, header: str) -> str:
    """Build SQL for the header's first position: 0 if the header is missing, null if the sheet is missing."""
    return f"array_position(headers['{sheet}'], '{header}')"


def _date_position_sql(feed: Feed) -> str:
    return f"greatest({_header_position_sql(feed.name, DATE_HEADER)}, 1)"


def _slot_position_sql(index: int) -> str:
    def position_sql(feed: Feed) -> str:
        headers = list(feed.count_headers.values())
        return (
            _header_position_sql(feed.name, headers[index])
            if index < len(headers)
            else "0"
        )

    return _case_by_feed_sql(position_sql)


def _case_by_feed_sql(build_expr: Callable[[Feed], str]) -> str:
    branches = " ".join(f"WHEN '{feed.name}' THEN {build_expr(feed)}" for feed in FEEDS)
    return f"CASE sheet_name {branches} END"


def _matching_counts_sql(count_columns: Iterable[str], position_predicate: str) -> str:
    """Build a SQL array with each count's name if its header position satisfies the predicate, otherwise null."""

    def name_or_null_sql(count: str) -> str:
        feed = FEED_BY_METRIC[count]
        return f"if({_header_position_sql(feed.name, feed.count_headers[count])} {position_predicate}, '{count}', NULL)"

    return f"array({', '.join(map(name_or_null_sql, count_columns))})"


def _first_violation_sql() -> str:
    """Build SQL for the first validation rule a workbook violates, with the affected sheet and header."""

    def result_struct_sql(
        status: str, sheet: str | None = None, header: str | None = None
    ) -> str:
        sheet, header = (
            f"'{text}'" if text else "string(NULL)" for text in (sheet, header)
        )
        return f"struct('{status}' AS verdict, {sheet} AS sheet_name, {header} AS missing_header)"

    required_headers = [
        ("mapping_column", MAPPING_SHEET, feed.id_header) for feed in FEEDS_BOTTOM_UP
    ]
    required_headers += [("feed_key", feed.name, feed.id_header) for feed in FEEDS]
    header_rules = " ".join(
        f"WHEN {_header_position_sql(sheet, header)} = 0 THEN {result_struct_sql(status, sheet, header)}"
        for status, sheet, header in required_headers
    )
    return f"""
        CASE WHEN headers IS NULL THEN {result_struct_sql("unreadable")}
             WHEN NOT {_has_sheet_sql(MAPPING_SHEET)} THEN {result_struct_sql("no_mapping")}
             {header_rules}
             ELSE {result_struct_sql("ok")} END"""
