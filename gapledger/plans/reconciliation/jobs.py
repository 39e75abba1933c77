"""Jobs that reconcile buyer, ad server and studio delivery counts per placement and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapledger.functions.labels import safe_folder_name
from gapledger.operators import report, trackers
from gapledger.operators.alignment import Alignment
from gapledger.operators.report import get_dependent_columns
from gapledger.publishing.handover import compute_control_totals
from gapledger.publishing.reconciliation import (
    Delivery,
    compare_runs,
    list_outputs,
    reconcile,
)
from gapledger.sources.tables import Days, Inputs, export_csv, read_trackers
from gapledger.spec import (
    BUYER,
    DAY,
    FEEDS,
    GAP_NAMES,
    GROUP_COLUMNS,
    METRICS,
    SERVER,
    STUDIO,
)
from gapledger.storage.workspace import resolve_output_folder, written


def reconcile_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    list_creatives: bool = True,
    folder_per_group: bool = False,
    handover_files: bool = False,
    days: Days = Days(),
) -> DataFrame:
    """Run the full reconciliation, publish it as a timestamped run and return the report.

    The report has a detail row for each slice and day with a non-zero metric, followed by one total row per group.
    Account teams share it with partners. See `publishing.reconciliation` for details of the run and its
    options.
    """
    delivery = Delivery(file_format, list_creatives, folder_per_group, handover_files)
    return reconcile(spark, source, output, delivery=delivery, days=days).read("report")


def group_handover_files(
    spark: SparkSession, source: str, output: str | None = None, *, days: Days = Days()
) -> DataFrame:
    """Publish a run with one CSV export per group, and return control totals computed from those files.

    Each file has only the columns that apply to its group, uses readable headers and ends with a `Grand Total` row.
    The result has one row per file and column, so recipients can verify that a file is complete.
    """
    run = reconcile(
        spark, source, output, delivery=Delivery(handover_files=True), days=days
    )
    return compute_control_totals(run.folder / "handover")


def reconcile_summary(
    spark: SparkSession, source: str, output: str | None = None, *, days: Days = Days()
) -> DataFrame:
    """Return a summary with one row per group, without building the daily report.

    Every group, even one without data, has its position, sources, totals and eight rounded gaps. Rows are aggregated
    across days before the first shuffle, so this is a cheap way to find groups that need investigation.
    """
    totals = Alignment.of_inputs(
        Inputs.read(spark, source, days=days), by=()
    ).all_group_totals()
    return written(report.with_group_position(report.summary(totals)), output)


def reconcile_without_studio(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a run for campaigns without a studio, and return its summary.

    Each server group aggregates all its creatives into one time series, and the summary has no studio columns.
    """
    return (
        reconcile(spark, source, output, feeds=(BUYER, SERVER))
        .read("summary")
        .drop("group_pos")
    )


def reconcile_without_server(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a run before ad server data is available, and return its report.

    Groups and slices still follow the mapping, so the rows align with a later full run. Columns that depend on the
    server feed are dropped.
    """
    return (
        reconcile(spark, source, output, feeds=(BUYER, STUDIO))
        .read("report")
        .drop(*get_dependent_columns(SERVER))
    )


def reconcile_without_buyer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a run that compares only the studio and ad server feeds, and return its report.

    This shows whether impressions are lost after the creative has loaded. Columns that depend on the buyer feed are
    dropped.
    """
    return (
        reconcile(spark, source, output, feeds=(SERVER, STUDIO))
        .read("report")
        .drop(*get_dependent_columns(BUYER))
    )


def reconcile_with_trackers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarize each group once per third-party tracker, using that tracker as the server feed.

    Clients often bill based on their own tracker. There is one row per tracker and group whose server ID it reports,
    and the output is partitioned by tracker.
    """
    inputs = Inputs.read(spark, source, (BUYER, STUDIO))
    summaries = trackers.summarize_by_tracker(inputs, read_trackers(spark, source))
    summaries = summaries.withColumn("tracker_folder", safe_folder_name("tracker"))
    return written(summaries, output, partition_by="tracker_folder").drop(
        "tracker_folder"
    )


def reconcile_csv_exports(
    spark: SparkSession, source: str, output: str | None = None, *, gzip: bool = True
) -> DataFrame:
    """Export inputs and results as CSV files, and return the total rows read back from them.

    The inputs are written to `exports` with their export headers, and the run under `runs` is built from those
    files, so partners can verify it against the exact data they received. CSV files are several times larger than
    the source tables, so all files are compressed as `.csv.gz` unless `gzip` is false.
    """
    folder = resolve_output_folder(spark, output)
    export_csv(spark, source, folder / "exports", gzip=gzip)
    delivery = Delivery("csv.gz" if gzip else "csv")
    run = reconcile(
        spark, (folder / "exports").path, (folder / "runs").path, delivery=delivery
    )
    totals = run.read("report").where("row_type = 'total'")
    return totals.selectExpr(*GROUP_COLUMNS, "server_id", *METRICS, *GAP_NAMES)


def publish_report_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resume the latest run, or start a new one, and return a manifest of its outputs.

    This job is intended for schedulers and is safe to retry. The manifest has one row for each group report, the
    summary and any warnings, with row counts and date ranges read from the files.
    """
    return list_outputs(reconcile(spark, source, output, resume=True))


def rerun_difference(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    closing_day: str = "2026-03-01",
) -> DataFrame:
    """Find the days before `closing_day` whose metrics have changed since they were reported.

    Two runs are stored: one as of the start of that day and one with all rows. Each group and day that is new or has
    different lead metrics is returned with both versions, so that invoices can be corrected.
    """
    runs_path = resolve_output_folder(spark, output).path
    baseline_run = reconcile(
        spark, source, runs_path, delivery=None, received_before=closing_day
    )
    current_run = reconcile(spark, source, runs_path, delivery=None)
    return compare_runs(baseline_run, current_run).where(
        F.col(DAY) < F.lit(closing_day).cast("date")
    )


def aligned_slice_days(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the three feeds as a wide table with one row per slice and day, partitioned by day.

    This is the base table for dashboards. Unlike the report, it keeps all-zero days, and a flag per feed
    distinguishes reported zeros from zero-filled missing values.
    """
    daily_slices = Alignment.of_inputs(Inputs.read(spark, source)).per_slice()
    columns = [
        *GROUP_COLUMNS,
        "studio_id",
        DAY,
        "server_id",
        *(feed.reported for feed in FEEDS),
        *METRICS,
    ]
    return written(daily_slices.selectExpr(*columns), output, partition_by=DAY)
