"""Backfills: replay the tables in `source` through each streaming job and return its stored result.

`output` holds the job's checkpoint and results. Rerunning a job with the same `output` resumes it and processes
the rows added to the tables since the last run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapledger.sources.tables import read_feeds, read_mapping, read_table
from gapledger.sources.workbooks import read_uploads
from gapledger.spec import BUYER, FEEDS, SERVER, Feed
from gapledger.storage.workspace import resolve_output_folder
from gapledger.streaming.deduped_daily import DedupedDailyStream
from gapledger.streaming.group_gaps import GroupGapStream
from gapledger.streaming.mapping_warnings import MappingWarningStream
from gapledger.streaming.overdue import OverdueStream
from gapledger.streaming.workbook_inbox import WorkbookInboxStream


def stream_group_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the three lead metrics and their gaps per group and day from the three feed streams.

    This surfaces a broken placement within one micro-batch instead of at the next full run.
    """
    job = GroupGapStream(
        resolve_output_folder(spark, output), read_mapping(spark, source)
    )
    job.replay(_read_feeds_by_name(spark, source, FEEDS), "received_at", "row_ord")
    return job.read()


def stream_deduped_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain daily totals per creative from the buyer stream, deduplicating identical rows.

    Resent files do not inflate the buyer's metrics, no matter how late they arrive.
    """
    job = DedupedDailyStream(resolve_output_folder(spark, output), BUYER)
    job.replay(_read_feeds_by_name(spark, source, [BUYER]), "received_at", "row_ord")
    return job.read()


def stream_server_overdue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Raise one alert for each server ID and day that the buyer reported within 72 hours and the server did not.

    The missing export can then be requested before the day is reconciled. Late rows do not retract alerts.
    """
    job = OverdueStream(
        resolve_output_folder(spark, output), read_mapping(spark, source)
    )
    job.replay(
        _read_feeds_by_name(spark, source, [BUYER, SERVER]), "received_at", "row_ord"
    )
    job.settle()
    return job.read()


def stream_mapping_warnings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the list of creatives with conflicting parents from the stream of mapping edits.

    This gives immediate feedback on whether an edit caused or resolved a conflict.
    """
    mapping_df = read_mapping(spark, source)
    job = MappingWarningStream(resolve_output_folder(spark, output), mapping_df)
    job.catch_up(read_table(spark, source, "mapping_edits"), mapping_df)
    return job.read()


def stream_workbook_inbox(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the results of each upload as it arrives, and return the ledger.

    The ledger has one row per workbook, recording whether it was accepted and how many groups, reports, rows and
    warnings it produced.
    """
    job = WorkbookInboxStream(resolve_output_folder(spark, output))
    job.replay({"uploads": read_uploads(spark, source)}, "uploaded_at", "workbook_id")
    return job.read()


def _read_feeds_by_name(
    spark: SparkSession, source: str, feeds: Sequence[Feed]
) -> dict[str, DataFrame]:
    return {
        feed.name: raw_df for feed, raw_df in read_feeds(spark, source, feeds).items()
    }
