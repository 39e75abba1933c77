"""Tests that stored tables reach the same state after out-of-order, repeated or interrupted loads."""

from __future__ import annotations
from gapledger.maintained.mapping import StoredMapping
from gapledger.operators.edits import edited_states
from gapledger.plans.feeds.jobs import buyer_rows_clean, feed_quarantine
from gapledger.plans.incremental.jobs import incremental_daily_load, summary_refresh
from gapledger.sources.tables import read_mapping, read_table
from gapledger.spec import BUYER, GROUP_COLUMNS
from tests.support.faults import stopping_before
from tests.support.tables import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)


def test_daily_load_resumes_after_interruption_and_is_idempotent(
    spark, awkward, folder
):
    with stopping_before("versions/2"):
        incremental_daily_load(spark, awkward, folder.path)
    for _ in range(2):
        assert_matches_definition(
            "incremental_daily_load",
            incremental_daily_load(spark, awkward, folder.path),
            awkward,
        )
        assert (folder / "versions").names() == ["1", "2", "3"]


def test_late_edits_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, awkward, folder
):
    edits_df = edited_states(read_table(spark, awkward, "mapping_edits"))
    for batch_filter in (
        "month(edited_at) > 2",
        "month(edited_at) <= 2",
        "edit_id < 50",
    ):
        table = StoredMapping(folder, read_mapping(spark, awkward))
        table.merge(edits_df.where(batch_filter))
    assert_matches_definition("mapping_edits_merge", table.read(), awkward)


def test_repeated_summary_refresh_is_noop(spark, awkward, folder):
    first_df = summary_refresh(spark, awkward, folder.path)
    versions = (folder / "versions").names()
    second_df = summary_refresh(spark, awkward, folder.path)
    assert set(collect_rows(second_df, "change_kind")) == {("same",)}
    assert_same_rows(
        collect_rows(second_df, *GROUP_COLUMNS, "old_buyer_requested"),
        collect_rows(
            first_df.where("change_kind <> 'removed'"),
            *GROUP_COLUMNS,
            "new_buyer_requested",
        ),
    )
    assert (folder / "versions").names() == versions


def test_clean_and_quarantined_rows_cover_entire_feed(spark, awkward, folder):
    clean_df = buyer_rows_clean(spark, awkward, (folder / "clean").path)
    feed_quarantine(spark, awkward, (folder / "quarantine").path)
    assert "report_date=2026-02-14" in (folder / "clean").names()

    quarantined_df = spark.read.parquet((folder / "quarantine").path).where(
        "feed = 'buyer'"
    )
    dropped_df = read_table(spark, awkward, "buyer_feed").join(
        clean_df, "row_ord", "anti"
    )
    assert_same_rows(
        collect_rows(
            quarantined_df,
            "row_ord",
            "raw_date",
            "raw_id",
            *BUYER.counts,
            "remark",
            "received_at",
        ),
        collect_rows(dropped_df),
    )
