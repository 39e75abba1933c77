"""Tests that each injected fault is diagnosed as the root cause of its group's gap."""

from __future__ import annotations

from datetime import date

from gapledger.plans.gaps.jobs import gap_cause_diagnosis
from tests.support.tables import make_feed_rows, collect_rows, write_tables

_VOLUMES = {day: 1000 + 900 * (day * day % 7) for day in range(1, 15)}


def _make_buyer_rows(creative_id, shown_share=1.0):
    return [
        (date(2026, 1, day), creative_id, volume, volume * shown_share, 0, 0, 0)
        for day, volume in _VOLUMES.items()
    ]


def _make_server_rows(server_id, impression_ratio=0.99, invalid_share=0.0, shift=0):
    return [
        (
            date(2026, 1, day + shift),
            server_id,
            volume * impression_ratio,
            0,
            0,
            volume * invalid_share,
        )
        for day, volume in _VOLUMES.items()
    ]


def test_diagnoses_injected_faults(spark, tmp_path):
    cases = {
        "healthy": (_make_buyer_rows("healthy"), _make_server_rows("healthy"), None),
        "typo": (_make_buyer_rows("typo"), _make_server_rows("tpyo"), "mapping_fault"),
        "claims": (
            _make_buyer_rows("claims"),
            _make_server_rows("claims"),
            "mapping_fault",
        ),
        "partial": (
            _make_buyer_rows("partial"),
            _make_server_rows("partial", 1.5),
            "mapping_fault",
        ),
        "down": (_make_buyer_rows("down"), _make_server_rows("down")[:9], "outage"),
        "late": (
            _make_buyer_rows("late"),
            _make_server_rows("late", shift=1),
            "day_shift",
        ),
        "twice": (
            _make_buyer_rows("twice") + _make_buyer_rows("twice")[:6],
            _make_server_rows("twice"),
            "resent_rows",
        ),
        "bots": (
            _make_buyer_rows("bots"),
            _make_server_rows("bots", 0.7, invalid_share=0.28),
            "invalid_traffic",
        ),
        "heavy": (
            _make_buyer_rows("heavy", shown_share=0.7),
            _make_server_rows("heavy", 0.69),
            "slow_loading",
        ),
        "riddle": (
            _make_buyer_rows("riddle"),
            _make_server_rows("riddle", 0.7),
            "unexplained",
        ),
    }
    studio_rows = [
        (date(2026, 1, day), "partial", volume * 1.52, volume * 1.5, 0, 0)
        for day, volume in _VOLUMES.items()
    ]
    input_dir = write_tables(
        tmp_path,
        id_mapping=[
            *((row_ord, name, name, name) for row_ord, name in enumerate(cases)),
            (99, "healthy", "claims", "claims"),
        ],
        buyer_feed=make_feed_rows(
            *(row for rows, _, _ in cases.values() for row in rows)
        ),
        server_feed=make_feed_rows(
            *(row for _, rows, _ in cases.values() for row in rows)
        ),
        studio_feed=make_feed_rows(*studio_rows),
    )
    causes = dict(
        collect_rows(gap_cause_diagnosis(spark, input_dir), "group_key", "cause")
    )
    assert causes == {name: cause for name, (_, _, cause) in cases.items() if cause}


def test_shares_are_between_zero_and_one_on_edge_case_input(spread_spark, awkward):
    diagnosis_df = gap_cause_diagnosis(spread_spark, awkward)
    shares = collect_rows(
        diagnosis_df,
        *(name for name in diagnosis_df.columns if name.endswith("_share")),
    )
    assert shares and all(0 <= share <= 1 for row in shares for share in row)
