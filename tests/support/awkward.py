"""A small campaign covering every edge case the inputs allow. All IDs and texts are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from gapledger.spec import FEEDS, SERVER, Feed
from tests.support.tables import write_tables

_DAYS = [date(2026, 2, 14) + timedelta(days) for days in range(26)]
_SPECIAL_CHARACTER_TEXT = 'Früh/jahr: 50% = "neu"\\ \n😀'
_BLANKS = [None, "", " ", " , ", "NaN", "nAn", "\xa0"]
_INVALID_DATES = [
    None,
    "Grand Total",
    "2026-02-30",
    "46031",
    "25/01/2026",
    "2026-02",
    "٢٠٢٦-02-20",
    "2026-02-20x",
]
_OUTLIER_DATES = ["1500-1-1", "12/31/2199", "2024-02-29"]
_EDGE_CASE_COUNTS = [
    None,
    "",
    "1,200",
    "7d",
    "NaN",
    "inf",
    "1e999",
    "-3",
    "12.5",
    "+7",
    ".5",
    "5.",
    "1E3",
    " 12\t",
    "0x10",
]
_REMARKS = [None, 'said "no", twice\r\nand left\\', "#", '""', "a\rb"]

_MAPPING = [
    # A hot server key, and a studio placement shared by many servers.
    *((f"c{n}", f"s{n // 2}", "600") for n in range(24)),
    *((f"w{n}", "wide", str(610 + n % 6)) for n in range(12)),
    ("w0", "s1", "600"),
    ("w1", "narrow", "611"),
    # A chain of shared placements, and a duplicate row.
    *((f"k{n}", f"link{n // 2}", str(700 + (n + 1) // 2)) for n in range(14)),
    ("c0", "s0", "600"),
    # A creative with no studio in a group sliced by studio, and a server whose creatives all belong to another server.
    ("loose", None, "600"),
    (None, "s3", "620"),
    # Groups inherit parent IDs from their first row, even if those are blank and a later row has values.
    ("heir", "s4", "621"),
    ("heir", None, None),
    ("h2", "kin", "622"),
    ("h3", "kin", None),
    ("orphan", None, None),
    ("orphan", "late", "623"),
    # The same ID at all three levels, numeric-looking IDs, names pasted as IDs and non-BMP code points.
    ("600", None, None),
    ("007", "600", None),
    ("7", "12e45678", "10"),
    ("x9", None, "9"),
    ("p1", _SPECIAL_CHARACTER_TEXT, _SPECIAL_CHARACTER_TEXT),
    ("ｚ", "ｚ", _SPECIAL_CHARACTER_TEXT),
    ("😀", "😀", _SPECIAL_CHARACTER_TEXT),
    # Rows with a single ID, and a row with no IDs.
    (None, None, "630"),
    (None, "bare", None),
    (None, None, None),
]

# Mapped IDs that never appear in a feed, and unmapped IDs that do.
_UNREPORTED_IDS = ["Typo1", "ab", "451.0", "é😀z", "aab", "É1"]
_UNMAPPED_IDS = [
    "typo1",
    "TYPO1",
    "ba",
    "451",
    "é😁z",
    "éz",
    "aaab",
    "a",
    "ab.0",
    "é1",
    "(not set)",
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    mapping = [
        *_MAPPING,
        *((entity_id, entity_id, entity_id) for entity_id in _UNREPORTED_IDS),
        ("c1", None, "mute"),
    ]
    ids_by_feed = {
        feed: [*sorted({row[column] for row in _MAPPING} - {None}), *_UNMAPPED_IDS]
        for feed, column in zip(FEEDS, (0, 2, 1))
    }
    return write_tables(
        output_dir,
        id_mapping=[
            (
                3 * index - 20,
                *(_random_id_cell(rng, entity_id) for entity_id in row),
                rng.choice(_REMARKS),
            )
            for index, row in enumerate(mapping)
        ],
        **{f"{feed.name}_feed": _feed(rng, feed, ids_by_feed[feed]) for feed in FEEDS},
        tracker_feed=_generate_tracker_rows(rng),
        server_corrections=_generate_correction_rows(rng),
        mapping_edits=_generate_mapping_edits(rng, mapping),
        gap_rules=[
            (1, "buyer_requested", "server_impressions", 10.0),
            (2, "buyer_requested", "server_impressions", 10.0),
            (3, "server_total_clicks", "studio_clicks", 0.0),
            (4, "buyer_wins", "buyer_wins", -1.0),
            (5, "buyer_shown", "studio_loaded", float("nan")),
            (6, "buyer_shown", "studio_loaded", None),
            (7, "buyer_shown", "studio_loaded", float("inf")),
            (8, "Buyer_Shown", "studio_loaded", 1.0),
            (9, None, "1; DROP", 1.0),
        ],
    )


def _random_id_cell(rng: random.Random, entity_id: str | None) -> str | None:
    if entity_id is None:
        return rng.choice(_BLANKS)
    return rng.choice(
        [
            entity_id,
            entity_id,
            entity_id,
            f" {entity_id}\t",
            f"\u3000{entity_id[0]},{entity_id[1:]} ,",
            f"{entity_id}\n",
        ]
    )


def _random_date_cell(rng: random.Random, day: date) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(_INVALID_DATES + _OUTLIER_DATES)
    short_formats = [
        f"{day.month}/{day.day}/{day.year} 8:00",
        f"\xa0{day.year}-{day.month}-{day.day}\n",
    ]
    return rng.choice([f"{day}", f"{day}T23:30:00-06:00", *short_formats])


def _random_feed_cells(
    rng: random.Random, feed: Feed, entity_id: str | None, day: date
) -> tuple:
    base_count = (
        0
        if rng.random() < 0.04
        else 100 if feed != SERVER or day < date(2026, 2, 26) else 400
    )
    counts = [
        (
            rng.choice(_EDGE_CASE_COUNTS)
            if rng.random() < 0.04
            else str(base_count and base_count + rng.randrange(-10, 11))
        )
        for _ in feed.counts
    ]
    return _random_date_cell(rng, day), _random_id_cell(rng, entity_id), *counts


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    hours = rng.choice([-5, 10, 24, 30, 30, 30, 72, 200, 900])
    return datetime.combine(day, time()) + timedelta(
        hours=hours, microseconds=rng.choice([-1, 0])
    )


def _feed(rng: random.Random, feed: Feed, entity_ids: list[str]) -> list[tuple]:
    rows = []
    for entity_id in [*entity_ids, None]:
        for day in _DAYS:
            for _ in range(rng.choice([0, *[1] * 12, 2])):
                cells = _random_feed_cells(rng, feed, entity_id, day)
                for _ in range(1 if rng.random() < 0.97 else 3):
                    rows.append(
                        (*cells, rng.choice(_REMARKS), _random_timestamp(rng, day))
                    )
    rng.shuffle(rows)
    return [(row_ord, *row) for row_ord, row in enumerate(rows)]


def _generate_tracker_rows(rng: random.Random) -> list[tuple]:
    server_ids = [
        600.0,
        610.0,
        621.0,
        622.0,
        9.0,
        451.0,
        -0.0,
        600.5,
        float("nan"),
        float("inf"),
        None,
    ]
    timestamps = [
        None,
        *(
            datetime.combine(day, time(23, 59, 59))
            for day in [date(2026, 1, 1), *_DAYS]
        ),
    ]
    tracker_names = ["second", "Second", "", "a/b=c%"]
    return 2 * [
        (
            rng.choice(timestamps),
            rng.choice(tracker_names),
            rng.choice(server_ids),
            rng.choice([None, 90, -4]),
            3,
        )
        for _ in range(300)
    ]


def _generate_correction_rows(rng: random.Random) -> list[tuple]:
    days = [date(2026, 1, 2), *_DAYS[:3]]
    rows = [
        (
            correction_id,
            *_random_feed_cells(
                rng, SERVER, rng.choice(["600", "9", "new", None]), rng.choice(days)
            ),
            datetime(2026, 3, rng.randrange(1, 5)),
        )
        for correction_id in range(80)
    ]
    return rng.sample(rows + rows[:20], 100)


def _generate_mapping_edits(rng: random.Random, mapping: list[tuple]) -> list[tuple]:
    rows = []
    for edit_id in range(150):
        row_ord = -20 if edit_id % 3 == 0 else 3 * rng.randrange(len(mapping) + 10) - 20
        ids = rng.choice(mapping[:3] if row_ord == -20 else mapping)
        edit_kind = rng.choice(["set", "set", "set", "set", "delete", "SET", None])
        cells = [_random_id_cell(rng, entity_id) for entity_id in ids]
        rows.append(
            (
                edit_id,
                row_ord,
                edit_kind,
                *cells,
                _random_timestamp(rng, rng.choice(_DAYS)),
            )
        )
    return rng.sample(rows + rows[:30], 180)
