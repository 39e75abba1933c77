"""Tests that fallback date formats do not cause a feed row's date to be parsed repeatedly."""

from __future__ import annotations

from datetime import date

from gapledger import BUYER, Days
from gapledger.operators.feeds import aggregate_daily_with_date_fallbacks
from gapledger.spec import DAY
from tests.support.tables import collect_rows


def test_default_date_formats_are_evaluated_once(spark, capsys):
    date_expr = "array('2026-01-05', ' 5-jAN-2026 10:00\nx', '2026/1/5T1', '31-Feb-2026', '6-Jan-2026', NULL)[int(id)]"
    count_exprs = (f"'1' AS {column}" for column in BUYER.counts)
    raw_df = spark.range(6).selectExpr(
        f"{date_expr} AS {DAY}", "'c' AS creative_id", *count_exprs
    )
    daily_df = aggregate_daily_with_date_fallbacks(
        raw_df,
        BUYER,
        Days(last_day="2026-01-05", date_formats=("yyyy/M/d", "d-MMM-yyyy")),
    )
    daily_df.explain()
    assert capsys.readouterr().out.count(r"\A[12]") == 1
    assert collect_rows(daily_df, DAY, "n_rows", "n_rescued") == [
        (date(2026, 1, 5), 3, 2)
    ]
