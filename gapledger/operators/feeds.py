"""Clean and aggregate raw feed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.cells import DATE_TYPES, to_count, to_day, to_id
from gapledger.functions.figures import gross_columns, sum_columns
from gapledger.operators.frames import union_by_name, with_computed_once
from gapledger.sources.tables import Days
from gapledger.spec import DAY, Feed


def parsed_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse the ID, day and count columns of a raw feed, preserving all rows and any other columns."""
    data_types = {field.name: field.dataType for field in raw.schema}
    key_exprs = {
        feed.id_column: to_id(feed.id_column, data_types[feed.id_column]),
        DAY: to_day(DAY, data_types[DAY]),
    }
    count_exprs = {
        metric: to_count(metric, data_types[metric])
        for metric in feed.counts
        if metric in data_types
    }
    # Keep an already typed date as a plain column so that filters on it can prune partitions and skip files.
    typed_day = (
        {DAY: key_exprs.pop(DAY)} if isinstance(data_types[DAY], DATE_TYPES) else {}
    )
    return with_computed_once(raw, key_exprs).withColumns(count_exprs | typed_day)


def usable_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed rows with a valid ID and day. Only these rows contribute to metrics."""
    return parsed_rows(raw, feed).where(
        f"{feed.id_column} IS NOT NULL AND {DAY} IS NOT NULL"
    )


def get_invalid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that lack a valid ID or day, with their raw values and a `reason` column."""
    missing_id = to_id(feed.id_column, raw.schema[feed.id_column].dataType).isNull()
    missing_day = to_day(DAY, raw.schema[DAY].dataType).isNull()
    reason = (
        F.when(~missing_id, "undated")
        .when(~missing_day, "no_id")
        .otherwise("undated_no_id")
    )
    return raw.where(missing_id | missing_day).withColumn("reason", reason)


def summed(raw: DataFrame, feed: Feed, by: Sequence[str] = (DAY,)) -> DataFrame:
    """Aggregate valid rows by ID and `by`, returning the row count and the sum of each count column.

    Map-side aggregation runs before the shuffle, so even a hot key with a third of the feed's rows
    costs no more downstream than any other ID.
    """
    return (
        usable_rows(raw, feed)
        .groupBy(feed.id_column, *by)
        .agg(F.expr("count(*) AS n_rows"), *sum_columns(feed.counts))
    )


def daily(raw: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate all of the feed's metrics by ID and day."""
    return summed(raw, feed).withColumns(gross_columns([feed]))


def aggregate_daily_with_date_fallbacks(
    raw: DataFrame, feed: Feed, days: Days
) -> DataFrame:
    """Aggregate by ID and day, with `n_rescued` counting the rows that needed a fallback date format."""
    dated_df = with_computed_once(
        raw, {"plain_day": to_day(DAY, raw.schema[DAY].dataType)}
    )
    dated_df = with_computed_once(
        dated_df, {DAY: F.coalesce("plain_day", days.further_day())}
    )
    return (
        usable_rows(Days(days.first_day, days.last_day).select(dated_df), feed)
        .groupBy(feed.id_column, DAY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(plain_day IS NULL) AS n_rescued"),
            *sum_columns(feed.counts),
        )
    )


def with_feed_name(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a `feed` column and rename the feed's ID column to `feed_id` so that feeds can be unioned."""
    return df.selectExpr(f"'{feed.name}' AS feed", "*").withColumnRenamed(
        feed.id_column, "feed_id"
    )


def union_lead_metrics(
    feeds: Mapping[Feed, DataFrame], *, usable_only: bool = True
) -> DataFrame:
    """Union the parsed rows of all feeds, with `feed`, `feed_id` and each feed's lead metric as `lead`."""
    parse_rows = usable_rows if usable_only else parsed_rows
    return union_by_name(
        with_feed_name(
            parse_rows(raw.drop(*set(feed.counts) - {feed.lead}), feed), feed
        ).withColumnRenamed(feed.lead, "lead")
        for feed, raw in feeds.items()
    )
