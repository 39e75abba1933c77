"""Incremental jobs that replay input changes into stored tables in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapledger.functions.figures import sum_columns
from gapledger.maintained.daily_feeds import CorrectedServerDaily, FeedDaily
from gapledger.maintained.mapping import StoredMapping, StoredSummary
from gapledger.operators import corrections, edits
from gapledger.operators.alignment import Alignment
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.mapping import clean_mapping, with_group
from gapledger.operators.report import summary
from gapledger.sources.loads import split_into_equal_loads, split_into_monthly_loads
from gapledger.sources.tables import (
    Inputs,
    read_feed,
    read_feeds,
    read_mapping,
    read_table,
)
from gapledger.spec import BUYER, SERVER, STUDIO
from gapledger.storage.workspace import resolve_output_folder, stored, written


def incremental_daily_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the buyer's daily table incrementally, with one batch per arrival month.

    Each batch is added to the totals of the days it covers, and only the affected weeks are rewritten. The table in
    `output` tracks ingested rows by `row_ord`, so the job can run nightly and load only new rows.
    """
    table = FeedDaily(resolve_output_folder(spark, output), BUYER)
    for batch in split_into_monthly_loads(
        table.new_rows(read_feed(spark, source, BUYER)), "received_at"
    ).values():
        table.add_load(batch)
    return table.read()


def server_corrections_upsert(
    spark: SparkSession, source: str, output: str | None = None, *, n_loads: int = 2
) -> DataFrame:
    """Store the ad server's daily totals, then upsert its corrections in `n_loads` batches.

    The latest correction for a day applies regardless of arrival order. `origin` and `feed_impressions` provide an
    audit trail of replaced values. Rerunning with the same `output` ingests only new feed rows and corrections.
    """
    table = CorrectedServerDaily(resolve_output_folder(spark, output))
    feed = read_feed(spark, source, SERVER)
    if "row_ord" in feed.columns:
        table.add_feed_load(feed)
    else:
        table.replace_feed(feed)
    for batch in split_into_equal_loads(
        read_table(spark, source, "server_corrections"), "issued_at", n_loads
    ).values():
        table.apply_corrections(batch)
    return table.read()


def reconcile_with_corrections(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the reconciliation summary with the ad server's corrections applied.

    Compare it with `reconcile_summary` to see which discrepancies the corrections resolved.
    """
    inputs = Inputs.read(spark, source, (BUYER, STUDIO))
    server_daily = corrections.feed_days(read_feed(spark, source, SERVER)).unionByName(
        corrections.corrected_days(read_table(spark, source, "server_corrections"))
    )
    server_totals = (
        corrections.restated(server_daily)
        .groupBy("server_id")
        .agg(*sum_columns(SERVER.counts))
    )
    alignment = Alignment.of(
        Hierarchy.of(inputs.mapping, [*inputs.feeds, SERVER]), inputs.feeds, by=()
    )
    return written(
        summary(alignment.with_sums(SERVER, server_totals).all_group_totals()), output
    )


def mapping_edits_merge(
    spark: SparkSession, source: str, output: str | None = None, *, n_loads: int = 2
) -> DataFrame:
    """Store the mapping, merge its edits in `n_loads` batches and return the current state.

    Each row records the last edit applied to it. Late-arriving and duplicate edits are handled safely.
    """
    mapping = read_mapping(spark, source)
    table = StoredMapping(resolve_output_folder(spark, output), mapping)
    if not (appended := table.appended(mapping)).isEmpty():
        table.merge(edits.original_states(appended))
    for batch in split_into_equal_loads(
        read_table(spark, source, "mapping_edits"), "edited_at", n_loads
    ).values():
        table.merge(edits.edited_states(batch))
    return table.read()


def mapping_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each mapping row, with `valid_from` and `valid_to`.

    Use it to explain the grouping in past reports. An edit that changes no ID does not create a new version.
    """
    return written(
        edits.build_version_history(_read_mapping_history(spark, source)), output
    )


def gaps_by_mapping_of_day(spark: SparkSession, source: str) -> DataFrame:
    """Compute the buyer-to-server gap per server ID and day, using the mapping as of the end of that day.

    Using the current mapping would attribute a reassigned creative's entire history to its new placement.
    """
    versions = edits.build_version_history(_read_mapping_history(spark, source))
    return edits.gaps_as_mapped(versions, read_feeds(spark, source, (BUYER, SERVER)))


def summary_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored group totals for the edited mapping, and return each group's old and new metrics.

    `change_kind` shows how the edits affected each group. If `output` has no summary yet, it is first initialized
    from the unedited mapping.
    """
    summary_table = StoredSummary(
        resolve_output_folder(spark, output), read_feeds(spark, source)
    )
    summary_table.start_from(clean_mapping(read_mapping(spark, source)))
    return summary_table.refresh(
        stored(with_group(edits.latest_states(_read_mapping_history(spark, source))))
    )


def _read_mapping_history(spark: SparkSession, source: str) -> DataFrame:
    original = edits.original_states(read_mapping(spark, source))
    return original.unionByName(
        edits.edited_states(read_table(spark, source, "mapping_edits"))
    )
