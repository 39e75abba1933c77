"""Reconcile a mapping against its feeds and publish the result as a run.

A run contains:

- `report`: the detail rows and the total row of every group, sorted by group and position so that
  readers can use file statistics for data skipping when filtering on a group;
- `summary`: one row per group, in group order;
- `warnings`: creatives with conflicting parents, written only if there are any;
- `handover`: optionally, one CSV file per group with only the columns that apply to it;
- `mapping` and `slice_days`: the cleaned mapping and the aligned metrics. These are written first and all other
  outputs are derived from them, so the outputs stay consistent even if the inputs change before a run is resumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.functions.labels import safe_folder_name
from gapledger.operators.alignment import Alignment, sum_aligned_counts
from gapledger.operators.changes import compare_lead_metrics
from gapledger.operators.frames import union_by_name
from gapledger.operators.hierarchy import Hierarchy, with_feed_availability
from gapledger.operators.mapping import clean_mapping, find_parent_conflicts
from gapledger.operators.report import (
    Reports,
    get_dependent_columns,
    get_group_report,
    with_group_position,
)
from gapledger.publishing.handover import write_group_files
from gapledger.sources.tables import Days, Inputs
from gapledger.spec import BUYER, DAY, FEEDS, GROUP_COLUMNS, MAIN_GAP, STUDIO, Feed
from gapledger.storage.runs import CSV_FORMATS, Run
from gapledger.storage.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

_GROUP_FOLDER_COLUMN = "group_folder"

# Display names used by `list_outputs` for outputs that are not specific to a group.
_RUN_LEVEL_OUTPUTS = {"summary": "Summary", "warnings": "Mapping_Warnings"}


@dataclass(frozen=True)
class Delivery:
    """Output options for the report, summary and warnings.

    Attributes:
        file_format: `parquet`, `csv`, or `csv.gz` for compressed CSV files.
        list_creatives: Whether report rows list their creatives. The list is stored in a single cell, so disable
            this if a placement has millions of them, and use the `slice_members` table instead.
        folder_per_group: Partition the report by group so that each group's files can be shared separately.
            Scales to thousands of groups, not millions.
        handover_files: Also write each group's report as a single human-readable CSV file.
    """

    file_format: str = "parquet"
    list_creatives: bool = True
    folder_per_group: bool = False
    handover_files: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in ("parquet", *CSV_FORMATS):
            raise ValueError(
                f"reports are delivered as parquet, csv or csv.gz, not as '{self.file_format}'"
            )


def reconcile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feeds: Sequence[Feed] = FEEDS,
    delivery: Delivery | None = Delivery(),
    days: Days = Days(),
    received_before: str | None = None,
    stamp: str | None = None,
    resume: bool = False,
) -> Run:
    """Reconcile the tables in the `source` folder and write a stamped run under `output`.

    Inputs are validated before anything is written.

    Args:
        feeds: The feeds to look for. Each is optional.
        delivery: Output options. If None, write only `mapping` and `group_days`, which is enough to compare runs.
        received_before: Use only feed rows loaded before this timestamp, for a point-in-time run.
        stamp: Start or resume the run with this stamp instead of the next available one.
        resume: Resume the latest run if it is incomplete and was started with the same arguments.
    """
    inputs = Inputs.read(spark, source, feeds, days)
    if received_before:
        inputs = inputs.where(
            F.col("received_at") < F.lit(received_before).cast("timestamp_ntz")
        )
    settings = {
        "source": str(source),
        "feeds": [feed.name for feed in inputs.feeds],
        "absent_counts": list(inputs.absent_counts),
        "days": [days.first_day, days.last_day, *days.date_formats],
        "received_before": received_before,
        "delivery": delivery and asdict(delivery),
    }
    run = Run.start(
        resolve_output_folder(spark, output), settings, stamp=stamp, resume=resume
    )

    mapping = run.write(
        "mapping",
        lambda: with_feed_availability(clean_mapping(inputs.mapping), inputs.feeds),
    )
    hierarchy = Hierarchy.resolve(mapping)
    alignment = Alignment.of(hierarchy, inputs.feeds)
    if delivery is None:
        run.write("group_days", alignment.per_group)
    else:
        _publish_outputs(
            run,
            alignment,
            replace(
                delivery,
                list_creatives=delivery.list_creatives and BUYER in inputs.feeds,
            ),
        )
    run.finish()
    return run


def read_group(run: Run, group_level: str, group_key: str) -> DataFrame:
    """Read one group's report, keeping only the columns supported by its sources and the supplied counts."""
    return get_group_report(
        run.read("report"), group_level, group_key, run.settings["absent_counts"]
    )


def list_outputs(run: Run) -> DataFrame:
    """List each group report and run-level output of a finished run, with row counts from the written data."""
    report_stats = (
        run.read("report")
        .groupBy("group_level", F.expr("'Group_' || group_key AS output_name"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
        )
    )
    run_level_stats = [
        run.read(name).selectExpr(
            "'run' AS group_level", f"'{title}' AS output_name", "count(*) AS n_rows"
        )
        for name, title in _RUN_LEVEL_OUTPUTS.items()
        if name in run.outputs
    ]
    return union_by_name([report_stats, *run_level_stats])


def compare_runs(old: Run, new: Run) -> DataFrame:
    """Diff two finished runs, returning the group days that were added, were removed or changed a lead metric."""
    return compare_lead_metrics(
        _read_group_days(old), _read_group_days(new), [*GROUP_COLUMNS, DAY]
    ).where("change_kind <> 'same'")


def _read_group_days(run: Run) -> DataFrame:
    if "group_days" in run.outputs:
        group_days = run.read("group_days")
    else:
        group_days = (
            run.read("slice_days")
            .groupBy(*GROUP_COLUMNS, DAY)
            .agg(*sum_aligned_counts(across_slices=True))
        )
    return group_days.withColumns(gap_columns([MAIN_GAP]))


def _publish_outputs(run: Run, alignment: Alignment, delivery: Delivery) -> None:
    spark = run.folder.spark
    slice_days, hierarchy, _ = run_concurrently(
        spark,
        partial(run.write, "slice_days", alignment.per_slice),
        partial(alignment.hierarchy.stored_for_reports, delivery.list_creatives),
        partial(_write_warnings, run, alignment.hierarchy.mapping, delivery),
    )
    reports = Reports.of(hierarchy, slice_days)
    partition_columns = [_GROUP_FOLDER_COLUMN] if delivery.folder_per_group else []
    report, _ = run_concurrently(
        spark,
        partial(
            run.write,
            "report",
            partial(_prepare_report, reports, delivery),
            delivery.file_format,
            partition_columns,
        ),
        partial(
            run.write,
            "summary",
            partial(_prepare_summary, reports),
            delivery.file_format,
        ),
    )
    if delivery.handover_files:
        run.publish(
            "handover",
            partial(write_group_files, report, run.settings["absent_counts"]),
        )


def _prepare_report(reports: Reports, delivery: Delivery) -> DataFrame:
    report = reports.rows(list_creatives=delivery.list_creatives)
    if not delivery.folder_per_group:
        return report
    report = report.withColumn(
        _GROUP_FOLDER_COLUMN, safe_folder_name("group_level || ' ' || group_key")
    )
    return report.sortWithinPartitions(_GROUP_FOLDER_COLUMN, "row_pos")


def _prepare_summary(reports: Reports) -> DataFrame:
    """Build the summary, dropping the studio columns if no group has a studio block."""
    summary = with_group_position(reports.summary())
    return (
        summary.drop(*get_dependent_columns(STUDIO))
        if summary.where("studio_present").isEmpty()
        else summary
    )


def _write_warnings(run: Run, mapping: DataFrame, delivery: Delivery) -> None:
    warnings = materialize(find_parent_conflicts(mapping))
    if not warnings.isEmpty():
        run.write("warnings", lambda: warnings, delivery.file_format)
