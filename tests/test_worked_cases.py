"""Tests that compare jobs with hand-calculated results, to catch mistakes shared by the code and the SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support.example import FIRST, MAPPING, SECOND, TABLES, THIRD
from tests.support.jobs import JOBS
from tests.support.tables import (
    assert_same_rows,
    make_feed_rows,
    collect_rows,
    write_tables,
)

_NOON = datetime(2025, 10, 2, 12)
_MIDNIGHT = datetime(2025, 10, 2)
_FRIDAY = date(2026, 1, 30)
_SUNDAY = date(2026, 2, 1)
_MONDAY = date(2026, 2, 2)
_NEXT_FRIDAY = date(2026, 2, 6)

# The example tables plus thresholds, corrections, and edits that remap 1003, delete 1005 and then only reformat an ID.
_EXAMPLE_TABLES = TABLES | {
    "gap_rules": [
        (1, "buyer_requested", "server_impressions", 10),
        (2, "buyer_requested", "server_impressions", 20),
        (3, "Buyer_Requested", "server_impressions", 0),
    ],
    "server_corrections": [
        (1, str(FIRST), "D1", "280", "0", "0", "0", _NOON),
        (2, str(FIRST), "D1", "300", "0", "0", "0", _MIDNIGHT),
        (3, str(SECOND), "D2", "5", "0", "0", "0", _NOON),
    ],
    "mapping_edits": [
        (1, 3, "set", "1003", "sb", "D2", _NOON),
        (2, 5, "delete", None, None, None, _MIDNIGHT),
        (3, 3, "set", "1,003", "sb", "D2", datetime(2025, 10, 3)),
    ],
}
_SHARED_STUDIO_TABLES = TABLES | {"id_mapping": [*MAPPING, (10, None, "sa", "D3")]}
_TWO_WEEK_TABLES = {
    "id_mapping": [(1, "c", None, "7")],
    "buyer_feed": make_feed_rows(
        *((day, "c", 100, 0, 0, 0, 0) for day in (_FRIDAY, _SUNDAY, _MONDAY, _MONDAY)),
        (_NEXT_FRIDAY, "c", 100, 101, "1,200", " ", -0.5),
    ),
    "server_feed": make_feed_rows(
        *(
            (day, "7", n, 0, 0, 0)
            for day, n in {
                _FRIDAY: 90,
                _SUNDAY: 100,
                _MONDAY: 150,
                _NEXT_FRIDAY: 110,
            }.items()
        )
    ),
    "tracker_feed": [
        (datetime(2026, 1, 30, 23), "t", 7.0, 80, 2),
        (datetime(2026, 1, 30), "t", 7.0, 5, None),
        (datetime(2026, 2, 9), "t", 7.0, 15, 1),
        (None, "t", 7.0, 1000, 0),
        (datetime(2026, 1, 30), "u", 7.5, 1000, 0),
    ],
}

# Job name -> (input tables, columns to compare, expected rows). Sums are written as floats.
_CASES = {
    "volume_waterfall": (
        _SHARED_STUDIO_TABLES,
        "feed raw_sum undated_sum no_id_sum unmapped_sum left_out_sum counted_again_sum reported_sum",
        [
            ("buyer", 1986.0, 500.0, 0.0, 77.0, 999.0, 200.0, 610.0),
            ("server", 370.0, 0.0, 0.0, 0.0, 0.0, 0.0, 370.0),
            ("studio", 255.0, 0.0, 0.0, 0.0, 0.0, 190.0, 445.0),
        ],
    ),
    "miscounted_creatives": (
        _SHARED_STUDIO_TABLES,
        "creative_id fault n_slices n_groups excess_requested",
        [
            ("1001", "counted_again", 2, 2, 100.0),
            ("1002", "counted_again", 2, 2, 100.0),
            ("1004", "left_out", 0, 0, -999.0),
        ],
    ),
    "shared_studio_placements": (
        _SHARED_STUDIO_TABLES,
        "*",
        [("sa", 2, "D1,D3", 2, 200.0, 190.0)],
    ),
    "component_totals": (
        _SHARED_STUDIO_TABLES,
        "component_id n_creatives n_studios n_servers buyer_requested server_impressions studio_loaded",
        [
            (1, 5, 3, 2, 1319.0, 310.0, 228.0),
            (5, 1, 0, 1, 50.0, 60.0, None),
            (6, 1, 1, 0, 30.0, None, 27.0),
            (7, 1, 0, 0, 10.0, None, None),
        ],
    ),
    "server_share_by_creative": (
        _EXAMPLE_TABLES,
        "server_id report_date creative_id allocated_impressions",
        [
            ("D1", FIRST, "1001", 270 * 100 / 1279),
            ("D1", FIRST, "1002", 270 * 100 / 1279),
            ("D1", FIRST, "1003", 270 * 80 / 1279),
            ("D1", FIRST, "1004", 270 * 999 / 1279),
            ("D1", THIRD, None, 40.0),
            ("D2", FIRST, "1005", 60.0),
        ],
    ),
    "gap_rule_breaches": (
        _EXAMPLE_TABLES,
        "rule_id group_key n_compared n_breached first_breach max_abs_gap_pct",
        [
            (1, "D1", 2, 1, SECOND, 100.0),
            (1, "D2", 1, 1, FIRST, 20.0),
            (2, "D1", 2, 1, SECOND, 100.0),
        ],
    ),
    "studio_placement_gaps": (
        _EXAMPLE_TABLES,
        "group_key studio_id buyer_requested studio_loaded disputed_share requested_vs_studio_pct",
        [
            ("D1", "sa", 200.0, 190.0, 10 / 92, 5.0),
            ("D1", "sb", 120.0, 38.0, 82 / 92, 68.33),
            ("sc", "sc", 30.0, 27.0, 1.0, 10.0),
        ],
    ),
    "gap_breakdown": (
        _EXAMPLE_TABLES,
        "group_key difference server_missing buyer_missing not_shown invalid_traffic unexplained",
        [
            ("D1", 10.0, 40.0, -40.0, 25.0, 10.0, -25.0),
            ("D2", -10.0, 0.0, 0.0, 5.0, 0.0, -15.0),
        ],
    ),
    "missing_feed_spans": (
        _EXAMPLE_TABLES,
        "group_key feed first_date n_days",
        [
            ("D1", "server", SECOND, 1),
            ("D2", "server", SECOND, 1),
            ("D1", "buyer", THIRD, 1),
            ("D1", "studio", THIRD, 1),
        ],
    ),
    "network_daily_gaps": (
        _EXAMPLE_TABLES,
        "base_feed other_feed report_date n_base_ids n_other_ids base_sum other_sum",
        [
            ("buyer", "server", FIRST, 5, 2, 1329.0, 330.0),
            ("buyer", "server", SECOND, 2, 0, 40.0, 0.0),
            ("buyer", "server", THIRD, 0, 1, 0.0, 40.0),
            ("buyer", "studio", FIRST, 4, 2, 310.0, 217.0),
            ("buyer", "studio", SECOND, 1, 1, 40.0, 38.0),
            ("studio", "server", FIRST, 1, 1, 190.0, 270.0),
            ("studio", "server", SECOND, 1, 0, 38.0, 0.0),
            ("studio", "server", THIRD, 0, 1, 0.0, 40.0),
        ],
    ),
    "unmapped_feed_ids": (
        _EXAMPLE_TABLES,
        "*",
        [("buyer", "9999", 1, 1, FIRST, FIRST, 77.0)],
    ),
    "silent_mapped_ids": (
        _SHARED_STUDIO_TABLES,
        "feed_id first_row_ord n_mapping_rows partner_active",
        [("1008", 8, 1, False), ("sd", 8, 1, False), ("D3", 8, 2, True)],
    ),
    "arrival_delay_profile": (
        _EXAMPLE_TABLES,
        "*",
        [
            ("buyer", 100, 2, 40.0, 2 / 11),
            ("buyer", 101, 9, 1446.0, 1.0),
            ("server", 99, 1, 40.0, 1 / 3),
            ("server", 101, 2, 330.0, 1.0),
            ("studio", 100, 1, 38.0, 1 / 3),
            ("studio", 101, 2, 217.0, 1.0),
        ],
    ),
    "reconcile_with_corrections": (
        _EXAMPLE_TABLES,
        "group_key server_impressions requested_vs_server_pct",
        [
            ("D1", 320.0, 0.0),
            ("D2", 65.0, -30.0),
            ("D3", 0.0, None),
            ("sc", None, None),
            ("1007", None, None),
        ],
    ),
    "mapping_history": (
        _EXAMPLE_TABLES | {"id_mapping": MAPPING[2:5]},
        "row_ord version_num server_id valid_from valid_to",
        [
            (3, 1, "D1", None, _NOON),
            (3, 2, "D2", _NOON, None),
            (4, 1, "D1", None, None),
            (5, 1, "D2", None, _MIDNIGHT),
        ],
    ),
    "gaps_by_mapping_of_day": (
        _EXAMPLE_TABLES,
        "*",
        [
            ("D1", FIRST, 4, 1279.0, 270.0, 1009 / 1279 * 100),
            ("D1", THIRD, 0, 0.0, 40.0, None),
            ("D2", FIRST, 1, 50.0, 60.0, -20.0),
            ("D2", SECOND, 1, 40.0, 0.0, 100.0),
        ],
    ),
    "period_gaps": (
        _TWO_WEEK_TABLES,
        "period_kind period_start n_days buyer_requested server_impressions requested_vs_server_pct",
        [
            ("week", date(2026, 1, 26), 2, 200.0, 190.0, 5.0),
            ("week", _MONDAY, 2, 300.0, 260.0, 13.33),
            ("month", date(2026, 1, 1), 1, 100.0, 90.0, 10.0),
            ("month", _SUNDAY, 3, 400.0, 360.0, 10.0),
        ],
    ),
    "rolling_gaps": (
        _TWO_WEEK_TABLES,
        "report_date n_days_7d requested_7d server_7d gap_7d_pct requested_to_date server_to_date",
        [
            (_FRIDAY, 1, 100.0, 90.0, 10.0, 100.0, 90.0),
            (_SUNDAY, 2, 200.0, 190.0, 5.0, 200.0, 190.0),
            (_MONDAY, 3, 400.0, 340.0, 15.0, 400.0, 340.0),
            (_NEXT_FRIDAY, 3, 400.0, 360.0, 10.0, 500.0, 450.0),
        ],
    ),
    "reconcile_with_trackers": (
        _TWO_WEEK_TABLES,
        "tracker group_key buyer_requested server_impressions server_clicks studio_loaded requested_vs_server_pct",
        [("t", "7", 500.0, 100.0, 3.0, None, 80.0)],
    ),
    "tracker_agreement": (
        _TWO_WEEK_TABLES,
        "*",
        [("t", "7", 1, 1, 3, 90.0, 85.0, 0.0, 2.0, 5.56, None)],
    ),
    "funnel_violations": (
        _TWO_WEEK_TABLES,
        "*",
        [("buyer_shown", "c", _NEXT_FRIDAY, "buyer", 101.0, 100.0)],
    ),
    "repeated_feed_rows": (
        _TWO_WEEK_TABLES,
        "*",
        [("buyer", 3, "c", _MONDAY, 2, 100.0)],
    ),
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently and yield futures of their rows, keyed by job name."""

    def run_job(job: str, source: str) -> list[tuple]:
        return collect_rows(JOBS[job](spark, source), *_CASES[job][1].split())

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(
            run_job, job, write_tables(tmp_path_factory.mktemp(job), **_CASES[job][0])
        )
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", _CASES)
def test_job_matches_hand_calculated_results(results, job):
    assert_same_rows(results[job].result(), _CASES[job][2])
