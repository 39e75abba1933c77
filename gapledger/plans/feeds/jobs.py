"""Jobs that process each feed independently, including unmapped IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapledger.operators import feed_audit, sketches
from gapledger.operators.feeds import (
    daily,
    aggregate_daily_with_date_fallbacks,
    usable_rows,
    with_feed_name,
)
from gapledger.operators.frames import union_by_name
from gapledger.sources.tables import Days, read_feed, read_feeds
from gapledger.spec import BUYER, DAY, FEEDS, SERVER, STUDIO
from gapledger.storage.workspace import written


def buyer_rows_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write valid buyer rows with parsed IDs, dates and counts, partitioned by day.

    Filters on the raw date column cannot skip files. This table supports partition pruning, and the largest feed
    only has to be parsed once.
    """
    valid_df = usable_rows(read_feed(spark, source, BUYER), BUYER)
    return written(
        valid_df.select("row_ord", "creative_id", DAY, *BUYER.counts, "received_at"),
        output,
        partition_by=DAY,
    )


def buyer_daily(spark: SparkSession, source: str, *, days: Days = Days()) -> DataFrame:
    """Sum the buyer's counts per creative and day.

    Unmapped creatives and duplicate rows are included. `n_rows` is the number of input rows in each sum.
    """
    return daily(days.select(read_feed(spark, source, BUYER)), BUYER)


def server_daily(spark: SparkSession, source: str, *, days: Days = Days()) -> DataFrame:
    """Sum the ad server's counts per placement and day, both net and gross of invalid traffic.

    The buyer does not filter invalid traffic, so the gross counts are more comparable to its metrics.
    """
    return daily(days.select(read_feed(spark, source, SERVER)), SERVER)


def studio_daily(spark: SparkSession, source: str, *, days: Days = Days()) -> DataFrame:
    """Sum the studio's counts per placement and day.

    Unmapped placements and duplicate rows are included. `n_rows` is the number of input rows in each sum.
    """
    return daily(days.select(read_feed(spark, source, STUDIO)), STUDIO)


def feeds_daily(
    spark: SparkSession, source: str, output: str | None = None, *, days: Days = Days()
) -> DataFrame:
    """Write all three feeds' daily totals to one typed table, from exports with varying schemas and date formats.

    Each file is read using its own headers, and a missing ID header is an error. Fallback date formats recover
    rows that would otherwise be dropped as undated, and `n_rescued` counts those rows.
    """
    feeds = read_feeds(spark, source)
    return written(
        union_by_name(
            with_feed_name(
                aggregate_daily_with_date_fallbacks(feeds[feed], feed, days), feed
            )
            for feed in feeds
        ),
        output,
    )


def feed_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows without a valid ID or date, which are excluded from all metrics.

    Each row includes its rejection reason and lead metric count. The output table keeps all raw values so that
    rows can be corrected and reloaded.
    """
    quarantined_df = union_by_name(
        feed_audit.get_quarantined_rows(
            read_feed(spark, source, feed, with_remark=True), feed
        )
        for feed in FEEDS
    )
    return written(quarantined_df, output).select(
        "feed", "row_ord", "reason", "raw_date", "raw_id", "lead_count"
    )


def feed_cell_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the blank, unparseable, negative and fractional values in each of the 13 count columns.

    Cleaning silently coerces invalid values to 0. A spike here, such as in numbers with commas, indicates that an
    export format has changed.
    """
    return union_by_name(
        feed_audit.profile_cells(raw_df, feed)
        for feed, raw_df in read_feeds(spark, source).items()
    )


def repeated_feed_rows(spark: SparkSession, source: str) -> DataFrame:
    """List each set of exact duplicates among the valid rows, with the excess volume they add.

    Aggregations do not deduplicate rows, so a file delivered twice shows up as a gap.
    """
    return union_by_name(
        feed_audit.find_duplicate_rows(raw_df, feed)
        for feed, raw_df in read_feeds(spark, source).items()
    )


def funnel_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the IDs and days where a later stage of a feed's funnel has a higher count than an earlier stage.

    A feed with more renders than loads is internally inconsistent and should not be compared with other feeds.
    """
    return union_by_name(
        feed_audit.funnel_violations(raw_df, feed)
        for feed, raw_df in read_feeds(spark, source).items()
    )


def arrival_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feed's distribution of the delay in days between event date and arrival.

    `arrived_share` is cumulative, so it shows how long to wait for late data before finalizing a day.
    """
    return feed_audit.compute_arrival_delays(read_feeds(spark, source))


def approx_active_ids(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each feed's distinct IDs by day, week and month, alongside exact row counts.

    A sudden drop is the cheapest indicator of a truncated export.
    """
    return sketches.estimate_active_ids(read_feeds(spark, source))


def approx_heavy_ids(spark: SparkSession, source: str) -> DataFrame:
    """List the IDs that account for at least 0.1% of a feed's monthly volume.

    Their mapping rows are worth reviewing, since one error there outweighs thousands on low-volume IDs.
    """
    heavy_hitters_df = sketches.find_heavy_hitters(read_feeds(spark, source))
    return heavy_hitters_df.select(
        "feed", "month_start", "feed_id", "approx_weight", "month_weight"
    )
