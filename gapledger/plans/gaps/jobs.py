"""Gap analysis jobs. Most use daily group metrics: one row per group and day, with server metrics counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapledger.functions.figures import gap_columns
from gapledger.operators import (
    accounting,
    anomalies,
    diagnosis,
    sketches,
    trackers,
    trends,
)
from gapledger.operators.alignment import Alignment
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.mapping import clean_mapping
from gapledger.plans.group_days import build_buyer_server_days, build_group_days
from gapledger.sources.tables import (
    Days,
    Inputs,
    read_feed,
    read_feeds,
    read_mapping,
    read_table,
    read_trackers,
)
from gapledger.spec import BUYER, DAY, GROUP_COLUMNS, METRICS, SERVER, STUDIO


def group_daily_gaps(
    spark: SparkSession, source: str, *, days: Days = Days()
) -> DataFrame:
    """Compute all 15 metrics and ten gaps per group and day.

    The report's detail rows compare a single slice with the full server count. This job sums the slices first, so
    both sides of each server gap are at the same grain.
    """
    aligned_df = Alignment.of_inputs(
        Inputs.read(spark, source, days=days)
    ).per_group_with_slice_counts()
    return aligned_df.selectExpr(*GROUP_COLUMNS, DAY, "n_slices", *METRICS).withColumns(
        gap_columns()
    )


def period_gaps(spark: SparkSession, source: str, *, days: Days = Days()) -> DataFrame:
    """Aggregate each group by calendar week and calendar month to match billing periods.

    The rounded gaps are computed from period totals rather than by averaging daily gaps.
    """
    return trends.period_gaps(build_group_days(spark, source, days))


def rolling_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the buyer-server gap per group and day, over the trailing seven calendar days and cumulatively.

    Daily gaps are noisy, and these two measures show whether a gap is widening or narrowing.
    """
    return trends.rolling_gaps(build_group_days(spark, source))


def network_daily_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compare network-wide totals, with one row per feed pair and day.

    Groups can overlap, so summing them double-counts. This job counts each ID mapped to the other feed once.
    """
    return accounting.network_gaps(
        clean_mapping(read_mapping(spark, source)), read_feeds(spark, source)
    )


def gap_rule_breaches(
    spark: SparkSession, source: str, *, days: Days = Days()
) -> DataFrame:
    """Check daily group metrics against the limits in `gap_rules` and summarize breaches by rule and group.

    A rule can compare any two metrics, so teams can monitor their own thresholds without code changes.
    """
    return trends.summarize_rule_breaches(
        build_group_days(spark, source, days), read_table(spark, source, "gap_rules")
    )


def breach_streaks(spark: SparkSession, source: str) -> DataFrame:
    """List streaks of three or more consecutive days with a buyer-server gap above 10%.

    A single-day breach is often caused by late data, while a streak needs investigation.
    """
    return trends.find_breach_streaks(build_buyer_server_days(spark, source))


def worst_groups_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Rank each month's top 20 groups by the absolute difference between buyer and server.

    Ranking by percentage favours low-volume placements. Absolute differences, with each group's share of the month's
    disputed volume, show where the financial impact is largest.
    """
    return trends.rank_worst_groups_by_month(build_buyer_server_days(spark, source))


def missing_feed_spans(spark: SparkSession, source: str) -> DataFrame:
    """List the date ranges in which a group was active but one of its feeds had no rows.

    The report shows these days as 0 with a 100% gap, but the fix is to request the export again.
    """
    return trends.find_missing_spans(build_group_days(spark, source))


def approx_gap_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th percentiles of each daily gap per month.

    These provide a baseline for choosing the limits in `gap_rules`.
    """
    return sketches.estimate_gap_quantiles(build_group_days(spark, source))


def day_shift_detection(spark: SparkSession, source: str) -> DataFrame:
    """Find the date offset, up to two days, that best aligns each group's server and buyer counts.

    A clear nonzero best offset suggests a time zone mismatch or reporting delay rather than lost impressions.
    """
    return anomalies.detect_day_shifts(build_buyer_server_days(spark, source))


def gap_outlier_days(spark: SparkSession, source: str) -> DataFrame:
    """Detect days on which the buyer-server gap is an outlier relative to the group's median.

    A fixed threshold misses anomalies on stable placements and produces false positives on noisy ones.
    """
    return anomalies.detect_outlier_days(build_buyer_server_days(spark, source))


def gap_level_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Detect the change point at which a group's buyer-server gap shifted to a new sustained level.

    The result includes the levels before and after. The date helps identify the campaign change responsible.
    """
    return anomalies.detect_level_shifts(build_buyer_server_days(spark, source))


def gap_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each group's requested minus counted impressions into five additive components.

    The components are days without server data, days without buyer data, ads not shown, invalid traffic and a
    residual. Only the residual is open to dispute.
    """
    return accounting.gap_breakdown(build_group_days(spark, source))


def studio_placement_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Break down each group's buyer-studio gap by studio placement.

    A large group's total can mask a faulty placement, so each placement is reported with its own gaps and its share
    of the group's discrepancy.
    """
    inputs = Inputs.read(spark, source, (BUYER, STUDIO))
    return accounting.placement_gaps(Alignment.of_inputs(inputs, by=()).per_slice())


def gap_cause_diagnosis(spark: SparkSession, source: str) -> DataFrame:
    """Identify the likely root cause for each group with a buyer-server gap above 10%.

    Six candidate causes are scored by how much of the discrepancy they explain, so tickets can be routed to the
    right team. See `diagnosis.likeliest_causes` for details.
    """
    return diagnosis.likeliest_causes(
        Hierarchy.of(read_mapping(spark, source)), read_feeds(spark, source)
    )


def volume_waterfall(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each feed's raw lead metric total to its reported total, step by step.

    The steps cover missing dates, missing IDs, and unmapped, excluded and double-counted volume, so an auditor can
    verify that all volume is accounted for.
    """
    return accounting.volume_waterfall(
        Hierarchy.of(read_mapping(spark, source)), read_feeds(spark, source)
    )


def server_share_by_creative(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each server placement's daily impressions to its creatives, in proportion to their requests.

    Billing uses the server count, which has no creative-level breakdown. Each day's allocations sum to that count.
    """
    feeds = read_feeds(spark, source, (BUYER, SERVER))
    return accounting.server_shares(
        clean_mapping(read_mapping(spark, source)), feeds[BUYER], feeds[SERVER]
    )


def tracker_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare each third-party ad server with the primary server per placement, over the days both report.

    If two servers agree with each other but not with the buyer, they are unlikely to be the source of the gap.
    """
    return trackers.compare_with_server(
        read_feed(spark, source, SERVER), read_trackers(spark, source)
    )
