"""Apply ad server corrections, each of which overwrites all counts for one server ID and day.

Feed aggregates and corrections are normalized to `SERVER_DAY_SCHEMA`. `restated` merges any number of these
rows regardless of order, so the same logic supports both a single batch run and incremental upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import sum_columns
from gapledger.operators.feeds import summed, usable_rows
from gapledger.spec import DAY, SERVER, build_columns_ddl

SERVER_DAY_SCHEMA = f"""
    server_id STRING, {DAY} DATE, issued_at TIMESTAMP_NTZ, correction_id BIGINT, n_corrections BIGINT,
    feed_impressions DOUBLE, {build_columns_ddl(SERVER.counts, "DOUBLE")}"""


def feed_days(raw_feed: DataFrame) -> DataFrame:
    return summed(raw_feed, SERVER).selectExpr(
        "server_id",
        DAY,
        *SERVER.counts,
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "bigint(NULL) AS correction_id",
        "0L AS n_corrections",
        "server_impressions AS feed_impressions",
    )


def corrected_days(raw_corrections: DataFrame) -> DataFrame:
    """Map each valid correction to a server-day row. Duplicates increment `n_corrections` but change no other count."""
    return usable_rows(raw_corrections, SERVER).selectExpr(
        "server_id",
        DAY,
        "issued_at",
        "correction_id",
        *SERVER.counts,
        "1L AS n_corrections",
        "double(NULL) AS feed_impressions",
    )


def restated(server_days: DataFrame) -> DataFrame:
    """Return one row per server ID and day with the latest correction's counts, falling back to the feed totals."""
    correction_struct = f"struct(issued_at, correction_id, {', '.join(SERVER.counts)})"
    return (
        server_days.groupBy("server_id", DAY)
        .agg(
            F.expr(
                f"max(if(correction_id IS NULL, NULL, {correction_struct})) AS latest"
            ),
            *sum_columns(["n_corrections", "feed_impressions", *SERVER.counts]),
        )
        .selectExpr(
            "server_id",
            DAY,
            "latest.issued_at",
            "latest.correction_id",
            "n_corrections",
            "feed_impressions",
            *(
                f"coalesce(latest.{count_col}, {count_col}) AS {count_col}"
                for count_col in SERVER.counts
            ),
        )
    )
