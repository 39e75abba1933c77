"""Reconcile uploaded workbooks in bulk, processing each independently and exactly once."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapledger.operators import sheets
from gapledger.operators.alignment import fill_missing_groups
from gapledger.operators.frames import union_by_name
from gapledger.operators.mapping import find_parent_conflicts
from gapledger.operators.report import (
    Reports,
    nullify_unused_studio_columns,
    get_group_report,
    summary,
)
from gapledger.publishing.report_books import write_books
from gapledger.sources.aliases import Aliases
from gapledger.sources.workbooks import read_uploads, parse_workbooks
from gapledger.storage.location import Location
from gapledger.storage.runs import Run, read_output, write_output
from gapledger.storage.workspace import (
    resolve_output_folder,
    read_folders,
    run_concurrently,
    stored,
)

_LEDGER_COUNTS = ("n_groups", "n_reports", "n_detail_rows", "n_warnings")
_LEDGER_SCHEMA = "workbook_id BIGINT, accepted BOOLEAN, " + ", ".join(
    f"{name} BIGINT" for name in _LEDGER_COUNTS
)


@dataclass(frozen=True)
class WorkbookResults:
    """A folder of numbered, atomically committed batches of reconciled workbooks.

    Each batch contains `report`, `summary`, `ledger` and `totals` (all metrics for every group), plus `warnings`
    and `rejected` if non-empty. Every row has a `workbook_id`. All workbooks in a batch share one query plan.
    """

    folder: Location
    aliases: Aliases | None = None

    def add(self, uploads: DataFrame) -> None:
        """Reconcile the uploads as a new batch, skipping any that an earlier batch processed."""
        last_batch_num = self.folder.last_number()
        if last_batch_num:
            uploads = uploads.join(self.ledger(), "workbook_id", "anti")
            if uploads.isEmpty():
                return
        self.folder.publish(
            str(last_batch_num + 1), partial(_write_batch, uploads, self.aliases)
        )

    def ledger(self) -> DataFrame:
        """Return one row per processed workbook with its acceptance status and, if accepted, its output counts."""
        return read_folders(self.folder.spark, _LEDGER_SCHEMA, self._folders("ledger"))

    def read(self, name: str) -> DataFrame | None:
        """Read the named output across all batches, or return None if no batch contains it."""
        folders = self._folders(name)
        return read_output(*folders) if folders else None

    def read_group(
        self, workbook_id: int, group_level: str, group_key: str
    ) -> DataFrame:
        """Read one group's report, keeping only the columns supported by its sources and the workbook's headers."""
        return get_group_report(
            self.read("report").where(F.col("workbook_id") == workbook_id),
            group_level,
            group_key,
        )

    def _folders(self, name: str) -> list[Location]:
        return self.folder.matching(f"[0-9]*/{name}")


def reconcile_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    aliases: Aliases | None = None,
    xlsx_reports: bool = False,
    n_batches: int = 1,
    stamp: str | None = None,
) -> WorkbookResults:
    """Reconcile a folder's `workbook_files` table into a stamped run, falling back to its .xlsx files.

    An interrupted run is resumed and skips workbooks that were already processed. Increase `n_batches` for
    long runs, since an interruption loses at most one batch of work. With `xlsx_reports`, also write one
    report workbook per accepted upload to the run's `reports` folder.
    """
    uploads = read_uploads(spark, source)
    aliases = aliases or Aliases.of(spark)
    settings = {"workbooks": str(source), "aliases": asdict(aliases)}
    run = Run.start(
        resolve_output_folder(spark, output), settings, stamp=stamp, resume=True
    )
    results = WorkbookResults(run.folder / "batches", aliases)
    for batch in range(n_batches):
        results.add(
            uploads.where(F.pmod(F.xxhash64("workbook_id"), n_batches) == batch)
            if n_batches > 1
            else uploads
        )
    if xlsx_reports:
        accepted = results.ledger().where("accepted").select("workbook_id")
        tables = map(results.read, ("report", "summary", "warnings"))
        run.publish("reports", partial(write_books, accepted, *tables, run.stamp))
    run.finish()
    return results


def _write_batch(uploads: DataFrame, aliases: Aliases | None, batch: Location) -> None:
    records = stored(
        sheets.aggregate_records(
            sheets.flatten_records(parse_workbooks(uploads, aliases=aliases))
        )
    )
    alignment = sheets.build_alignment(records)
    validation_results = sheets.verdicts(records)

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_output(df, batch / name)
        return read_output(batch / name)

    def write_if_not_empty(name: str, df: DataFrame) -> DataFrame:
        return df.limit(0) if df.isEmpty() else write_and_reload(name, df)

    slice_days, hierarchy, warnings, _ = run_concurrently(
        batch.spark,
        lambda: stored(alignment.per_slice()),
        alignment.hierarchy.stored_for_reports,
        lambda: write_if_not_empty(
            "warnings",
            find_parent_conflicts(alignment.hierarchy.mapping, sheets.WORKBOOK_KEY),
        ),
        lambda: write_if_not_empty(
            "rejected", validation_results.where("verdict <> 'ok'")
        ),
    )
    reports = Reports.of(hierarchy, slice_days)

    def write_summary() -> DataFrame:
        totals = write_and_reload(
            "totals", fill_missing_groups(hierarchy, reports.group_totals())
        )
        return write_and_reload(
            "summary",
            nullify_unused_studio_columns(
                summary(totals, sheets.WORKBOOK_KEY), hierarchy
            ),
        )

    report, summaries = run_concurrently(
        batch.spark,
        lambda: write_and_reload(
            "report", reports.rows(absent_counts=sheets.absent_counts(records))
        ),
        write_summary,
    )
    write_and_reload(
        "ledger", _build_ledger(validation_results, report, summaries, warnings)
    )


def _build_ledger(
    validation_results: DataFrame,
    report: DataFrame,
    summaries: DataFrame,
    warnings: DataFrame,
) -> DataFrame:
    entries = union_by_name(
        [
            validation_results.selectExpr("workbook_id", "verdict AS entry"),
            summaries.selectExpr("workbook_id", "'n_groups' AS entry"),
            report.selectExpr(
                "workbook_id",
                "if(row_type = 'total', 'n_reports', 'n_detail_rows') AS entry",
            ),
            warnings.selectExpr("workbook_id", "'n_warnings' AS entry"),
        ]
    )
    accepted_expr = "bool_or(entry = 'ok')"
    return entries.groupBy("workbook_id").agg(
        F.expr(f"{accepted_expr} AS accepted"),
        *(
            F.expr(f"if({accepted_expr}, count_if(entry = '{name}'), NULL) AS {name}")
            for name in _LEDGER_COUNTS
        ),
    )
