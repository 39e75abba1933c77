"""Tests for threshold boundaries, tie-breaking and unusually large inputs."""

from __future__ import annotations

from datetime import date, timedelta

from gapledger.operators.anomalies import (
    detect_day_shifts,
    detect_level_shifts,
    detect_outlier_days,
)
from gapledger.operators.trends import find_breach_streaks, rank_worst_groups_by_month
from gapledger.plans.mapping.jobs import id_repair_suggestions
from gapledger.plans.workbooks.jobs import workbook_feed_load
from tests.support.tables import make_feed_rows, collect_rows, write_tables
from tests.support.workbooks import build_workbook

_START = date(2026, 1, 1)


def _make_group_days(spark, **series: list[tuple[float, float] | None]):
    """Build consecutive daily rows per group key from (requested, server) impressions. None marks a missing day."""
    rows = [
        ("server", key, _START + timedelta(offset), *map(float, counts))
        for key, days in series.items()
        for offset, counts in enumerate(days)
        if counts
    ]
    schema = "group_level STRING, group_key STRING, report_date DATE, buyer_requested DOUBLE, server_impressions DOUBLE"
    flags = (
        f"true AS {feed}_{flag}"
        for feed in ("buyer", "server")
        for flag in ("block", "reported")
    )
    return spark.createDataFrame(rows, schema).selectExpr("*", *flags)


def test_streak_continues_on_sign_change_but_ends_on_missing_or_at_threshold_day(spark):
    low, high = (100, 80), (100, 120)
    daily_df = _make_group_days(
        spark,
        signs=[low, high, low],
        absent=[low, low, None, low],
        border=[low, low, (70, 63), low],
    )
    assert collect_rows(find_breach_streaks(daily_df), "group_key", "n_days") == [
        ("signs", 3)
    ]


def test_streak_threshold_compares_scaled_difference_to_base(spark):
    assert abs(14.1 - 12.69) * 10 > 14.1
    assert collect_rows(
        find_breach_streaks(_make_group_days(spark, edge=[(14.1, 12.69)] * 3)), "n_days"
    ) == [(3,)]


def test_level_shift_requires_two_full_windows_over_ten_points_apart(spark):
    baseline = [(100, 100)] * 5
    daily_df = _make_group_days(
        spark,
        jump=baseline + [(100, 89)] * 5,
        step=baseline + [(100, 90)] * 5,
        short=baseline + [(100, 50)] * 4,
    )
    assert collect_rows(detect_level_shifts(daily_df).drop("group_level")) == [
        ("jump", date(2026, 1, 6), 5, 5, 0, 11)
    ]


def test_outlier_must_deviate_over_one_point_when_mad_is_zero(spark):
    baseline = [(200, 200)] * 5
    daily_df = _make_group_days(
        spark, enough=[*baseline, (200, 199), (200, 196)], few=[*baseline, (200, 0)]
    )
    assert collect_rows(
        detect_outlier_days(daily_df), "group_key", "requested_vs_server_pct", "mad_pct"
    ) == [("enough", 2, 0)]


def test_day_shift_ties_prefer_smaller_magnitude_then_negative(spark):
    zero_days = [(0, 0)] * 3
    daily_df = _make_group_days(
        spark,
        both_ways=[*zero_days, (0, 5), (5, 0), (0, 5), *zero_days],
        flat=zero_days * 3,
    )
    assert dict(
        collect_rows(detect_day_shifts(daily_df), "group_key", "best_shift")
    ) == {"both_ways": -1, "flat": 0}


def test_ranking_breaks_ties_by_key_and_computes_shares_over_all_groups(spark):
    daily_df = _make_group_days(
        spark, g9=[(10, 0)], g10=[(0, 10)], small=[(5, 0)], agreed=[(7, 7)]
    )
    ranking = collect_rows(
        rank_worst_groups_by_month(daily_df, top=2),
        "rank_pos",
        "group_key",
        "disputed_share",
    )
    assert sorted(ranking) == [(1, "g10", 0.4), (2, "g9", 0.4)]


def test_id_repair_detects_typo_at_end_of_long_id(spark, tmp_path):
    long_prefix = "é" + "".join(map(str, range(1200)))
    source = write_tables(
        tmp_path,
        id_mapping=[(1, long_prefix + "a", None, None), (2, "x" * 500_000, None, None)],
        buyer_feed=make_feed_rows(
            (_START, long_prefix + "b", 1, 0, 0, 0, 0),
            (_START, long_prefix + "bb", 2, 0, 0, 0, 0),
        ),
    )
    assert collect_rows(
        id_repair_suggestions(spark, source), "match_kind", "lead_sum"
    ) == [("one_edit", 1)]


def test_id_repair_matches_very_long_ids_at_edit_distance_one(spark, tmp_path):
    numeric_id = "".join(map(str, range(110_000)))
    repeated_char_id = "x" * 500_000
    feed_ids = [
        numeric_id[:300_000] + "é" + numeric_id[300_001:],
        numeric_id[1:],
        repeated_char_id + "x",
        repeated_char_id + "xx",
    ]
    source = write_tables(
        tmp_path,
        id_mapping=[(1, numeric_id, None, None), (2, repeated_char_id, None, None)],
        buyer_feed=make_feed_rows(
            *(
                (_START, feed_id, index, 0, 0, 0, 0)
                for index, feed_id in enumerate(feed_ids)
            )
        ),
    )
    matches = collect_rows(
        id_repair_suggestions(spark, source), "match_kind", "lead_sum"
    )
    assert sorted(matches) == [("one_edit", 0), ("one_edit", 1), ("one_edit", 2)]


def test_sheet_spanning_multiple_chunks_is_fully_read(spark, tmp_path):
    buyer_rows = [
        ["Date", "Creative ID", "Requested"],
        *(["2026-01-01", "c", requested] for requested in range(5000)),
    ]
    mapping_rows = [["Creative ID", "Studio ID", "Server ID"]]
    (tmp_path / "large.xlsx").write_bytes(
        build_workbook({"Mapping": mapping_rows, "Buyer": buyer_rows})
    )
    assert collect_rows(
        workbook_feed_load(spark, str(tmp_path)), "n_rows", "buyer_requested"
    ) == [(5000, sum(range(5000)))]
