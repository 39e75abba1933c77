"""Reconcile hundreds of small random campaigns in one Spark plan and compare with the reference implementation."""

from __future__ import annotations

import random
from datetime import datetime

from gapledger.plans.workbooks.jobs import workbook_reconcile_report
from gapledger.spec import DATE_HEADER, FEEDS, FEEDS_BOTTOM_UP, Feed
from tests.support import by_hand
from tests.support.tables import assert_same_rows, collect_rows, write_tables
from tests.support.workbooks import build_workbook

# Keep cardinality low so that every kind of conflict, shared ID and gap occurs.
_IDS = ["a", "b", "10", "9", None, None]
_DAYS = ["2026-01-01", "1/2/2026", "2026-01-03", "never"]

Campaign = tuple[list[list], dict[Feed, list[list]]]


def _generate_campaign(rng: random.Random) -> Campaign:
    def generate_row(feed: Feed) -> list:
        return [
            rng.choice(_DAYS),
            rng.choice(_IDS),
            *(rng.choice("0000137") for _ in feed.counts),
        ]

    mapping = [rng.choices(_IDS, k=3) for _ in range(rng.randrange(8))]
    return mapping, {
        feed: [generate_row(feed) for _ in range(rng.randrange(8))]
        for feed in FEEDS
        if rng.random() < 0.8
    }


def _make_equivalent_campaign(rng: random.Random, campaign: Campaign) -> Campaign:
    """Return an equivalent campaign with mapping rows duplicated and feed rows split in two and shuffled."""
    mapping, feeds = campaign
    split_feeds = {
        feed: 2
        * [
            [day, feed_id, *(str(int(count) / 2) for count in counts)]
            for day, feed_id, *counts in rows
        ]
        for feed, rows in feeds.items()
    }
    return mapping + mapping[::-1], {
        feed: rng.sample(rows, len(rows)) for feed, rows in split_feeds.items()
    }


def _build_campaign_workbook(campaign: Campaign) -> bytes:
    mapping, feeds = campaign
    sheets = {"Mapping": [[feed.id_header for feed in FEEDS_BOTTOM_UP], *mapping]}
    for feed, rows in feeds.items():
        sheets[feed.name] = [
            [DATE_HEADER, feed.id_header, *feed.count_headers.values()],
            *rows,
        ]
    return build_workbook(sheets)


def test_reports_match_reference_with_split_duplicated_or_reordered_rows(
    spread_spark, tmp_path
):
    rng = random.Random(11)
    campaigns = [_generate_campaign(rng) for _ in range(400)]
    files = [
        (
            workbook_id,
            "random.xlsx",
            datetime(2026, 1, 1),
            _build_campaign_workbook(
                _make_equivalent_campaign(rng, campaign)
                if workbook_id % 2
                else campaign
            ),
        )
        for workbook_id, campaign in enumerate(campaigns)
    ]
    expected = [
        (workbook_id, group.level, group.key, position, *row.values())
        for workbook_id, campaign in enumerate(campaigns)
        for group in by_hand.build_groups(*campaign)
        for position, row in enumerate(group.report(), 1)
    ]
    report_df = workbook_reconcile_report(
        spread_spark, write_tables(tmp_path, workbook_files=files)
    )
    assert len(expected) > 1000
    assert_same_rows(collect_rows(report_df), expected)
