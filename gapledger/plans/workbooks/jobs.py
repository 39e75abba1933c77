"""Workbook jobs. Each reads the `workbook_files` table in `source`, falling back to the folder's .xlsx files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.maintained.workbook_figures import LatestFigures, WorkbookDaily
from gapledger.operators import report, sheets
from gapledger.publishing.report_books import read_report_workbooks
from gapledger.publishing.workbooks import reconcile_workbooks
from gapledger.sources.aliases import Aliases
from gapledger.sources.loads import split_into_equal_loads
from gapledger.sources.workbooks import read_uploads, parse_workbooks
from gapledger.spec import GROUP_COLUMNS, METRICS
from gapledger.storage.workspace import resolve_output_folder, stored, written


def workbook_reconcile_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile each valid upload independently, publish the results and return the combined reports.

    Each row includes its `workbook_id`. Rejected files are recorded in the run and do not block other uploads. An
    interrupted run is resumed.
    """
    return reconcile_workbooks(spark, source, output).read("report")


def workbook_report_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an .xlsx report for each valid upload, and return the cells read back from those files.

    Each report has a sheet of mapping warnings (if any), one sheet per group ending with its grand total, and a
    summary sheet. This is for users who upload a spreadsheet and expect results in the same format.
    """
    results = reconcile_workbooks(spark, source, output, xlsx_reports=True)
    return read_report_workbooks(
        results.folder.parent / "reports", results.ledger().where("accepted")
    )


def workbook_alias_reconcile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    alias_file: str | None = None,
) -> DataFrame:
    """Publish a run for uploads with vendor-specific sheet names and headers, and return each group's totals.

    `alias_file` is a JSON mapping between vendor and standard names; see the default, `sources/common_aliases.json`,
    for the format. There is one row per workbook and group, with all metrics and rounded gaps.
    """
    aliases = Aliases.of(spark, alias_file) if alias_file else Aliases.common()
    totals = reconcile_workbooks(spark, source, output, aliases=aliases).read("totals")
    return totals.select(*sheets.WORKBOOK_KEY, *GROUP_COLUMNS, *METRICS).withColumns(
        gap_columns(rounded=True)
    )


def workbook_reconcile_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Combine the group summaries of all valid uploads into one table.

    There is one row per workbook and group. Columns from missing sheets are null, so uploads with different
    structures can be queried together.
    """
    alignment = sheets.build_alignment(_id_totals(spark, source))
    summaries = report.summary(alignment.all_group_totals(), sheets.WORKBOOK_KEY)
    return written(
        report.nullify_unused_studio_columns(summaries, alignment.hierarchy), output
    )


def workbook_report_layout(spark: SparkSession, source: str) -> DataFrame:
    """List the applicable report columns for each workbook and group.

    The columns depend on the group's feed blocks and on which optional headers are present in the file.
    `WorkbookResults.read_group` returns a report in that layout.
    """
    id_totals = _id_totals(spark, source)
    alignment = sheets.build_alignment(id_totals)
    return (
        alignment.per_group()
        .join(sheets.absent_counts(id_totals), "workbook_id")
        .withColumn("columns", report.get_applicable_columns())
        .select(
            *alignment.hierarchy.group_key,
            F.size("columns").alias("n_columns"),
            F.array_join("columns", ",").alias("report_columns"),
        )
    )


def workbook_cells(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the recognized sheets of all readable uploads into one row per non-empty cell.

    Each row includes the cell's position and header, so a suspicious value can be traced back to its source
    cell.
    """
    return sheets.cells(parse_workbooks(read_uploads(spark, source)))


def workbook_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each upload, reporting the first sheet and header that fail.

    All validation results are written to `verdicts`. Rejected uploads are written to `quarantine` with their binary
    content, so they can be returned to the sender.
    """
    uploads = read_uploads(spark, source)
    folder = resolve_output_folder(spark, output)
    validation_results = sheets.verdicts(
        sheets.flatten_records(parse_workbooks(uploads, headers_only=True))
    )
    validation_results = written(validation_results, (folder / "verdicts").path)
    rejected = validation_results.where("verdict <> 'ok'").drop("file_name")
    written(uploads.join(rejected, "workbook_id"), (folder / "quarantine").path)
    return validation_results


def workbook_column_presence(spark: SparkSession, source: str) -> DataFrame:
    """Report which sheet, date column and count columns are present for each readable upload and feed.

    Missing count columns default to 0 everywhere else, so use this to check whether a 100% gap is just a missing
    header.
    """
    return sheets.get_column_presence(
        parse_workbooks(read_uploads(spark, source), headers_only=True)
    )


def workbook_feed_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the daily totals of every valid upload, one row per workbook, feed, ID and day.

    Downstream analyses can then query the metrics without parsing the files. Reloading a workbook ID replaces its
    rows. Files read from a folder are identified by path, so they keep their ID when overwritten.
    """
    table = WorkbookDaily(resolve_output_folder(spark, output))
    table.load(read_uploads(spark, source, id_by_path=True))
    return table.read()


def workbook_latest_figures(
    spark: SparkSession, source: str, output: str | None = None, *, n_loads: int = 2
) -> DataFrame:
    """Deduplicate metrics by feed, ID and day, keeping the values from the latest upload with that key.

    Users re-upload the same weeks with corrections, so summing across workbooks would double count them. The
    history is upserted in `n_loads` batches.
    """
    table = LatestFigures(resolve_output_folder(spark, output))
    for batch in split_into_equal_loads(
        read_uploads(spark, source), "uploaded_at", n_loads
    ).values():
        table.upsert(batch)
    return table.read()


def workbook_mapping_drift(spark: SparkSession, source: str) -> DataFrame:
    """List creatives whose parents differ between uploads, with the values from the latest upload.

    Each team maintains its own copy of the mapping, and these rows show where the copies have diverged.
    """
    return sheets.find_mapping_drift(
        sheets.flatten_records(parse_workbooks(read_uploads(spark, source)))
    )


def _id_totals(spark: SparkSession, source: str) -> DataFrame:
    return stored(
        sheets.aggregate_records(
            sheets.flatten_records(parse_workbooks(read_uploads(spark, source))), by=()
        )
    )
