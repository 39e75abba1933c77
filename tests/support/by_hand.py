"""A brute-force Python reference that reconciles one group at a time, for inputs that SQL cannot read."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from gapledger.spec import BUYER, FEED_BY_METRIC, GAPS, SERVER, STUDIO, Feed

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def as_id(cell: str | None) -> str | None:
    text = (cell or "").replace(",", "").strip(_WHITESPACE)
    return None if text.lower() in ("", "nan") else text


def parse_date(cell: str | None) -> date | None:
    date_text = re.split("[ T]", (cell or "").strip(_WHITESPACE))[0]
    year = r"(?P<year>\d{4})"
    month = r"(?P<month>\d\d?)"
    day = r"(?P<day>\d\d?)"
    for pattern in (f"{year}-{month}-{day}", f"{month}/{day}/{year}"):
        if match := re.fullmatch(pattern, date_text, re.ASCII):
            try:
                return date(
                    **{part: int(digits) for part, digits in match.groupdict().items()}
                )
            except ValueError:
                return None
    return None


def as_count(cell: str | None) -> float:
    text = (cell or "").strip(_WHITESPACE)
    try:
        value = float(text)
    except ValueError:
        return 0.0
    return (
        value if set(text) <= set("0123456789+-.eE") and math.isfinite(value) else 0.0
    )


def sum_by_id_and_day(
    feed: Feed, rows: Sequence[Sequence]
) -> dict[tuple[str, date], Counter]:
    """Parse rows of date, ID and count cells, and sum the counts by ID and day."""
    sums = defaultdict(Counter)
    for raw_date, raw_id, *counts in rows:
        if as_id(raw_id) and parse_date(raw_date):
            sums[as_id(raw_id), parse_date(raw_date)].update(
                dict(zip(feed.counts, map(as_count, counts)), n_rows=1)
            )
    return sums


@dataclass
class Group:
    level: str
    key: str
    server: str | None
    creatives: set[str]
    slices: dict[str | None, set[str]]
    daily: dict[Feed, dict[tuple[str, date], Counter]]

    @property
    def blocks(self) -> set[Feed]:
        ids_by_feed = {
            BUYER: self.creatives,
            SERVER: self.server,
            STUDIO: any(self.slices),
        }
        return {feed for feed in self.daily if ids_by_feed[feed]}

    def entries(self, studio_id: str | None) -> list[tuple[Feed, date, Counter]]:
        ids_by_feed = {
            BUYER: self.slices[studio_id],
            SERVER: {self.server},
            STUDIO: {studio_id},
        }
        return [
            (feed, day, sums)
            for feed, daily_sums in self.daily.items()
            for (entity_id, day), sums in daily_sums.items()
            if entity_id in ids_by_feed[feed]
        ]

    def total_entries(self) -> list[tuple[Feed, date, Counter]]:
        return [
            entry
            for index, studio_id in enumerate(self.slices)
            for entry in self.entries(studio_id)
            if index == 0 or entry[0] != SERVER
        ]

    def figures(
        self, entries: Sequence[tuple], *, rounded: bool
    ) -> dict[str, float | None]:
        metrics = {}
        for metric, feed in FEED_BY_METRIC.items():
            count_columns = feed.gross_counts.get(metric, [metric])
            total = float(
                sum(sums[column] for *_, sums in entries for column in count_columns)
            )
            metrics[metric] = total if feed in self.blocks else None
        for gap in GAPS:
            base = metrics[gap.base]
            other = metrics[gap.other]
            gap_pct = None if not base or other is None else (base - other) / base * 100
            metrics[gap.name] = (
                round(gap_pct * 100) / 100
                if rounded and gap_pct is not None
                else gap_pct
            )
        return metrics

    def report(self) -> Iterator[dict]:
        """Yield the detail rows and the total row, without row positions."""

        def make_row(
            row_type: str,
            day: date | None,
            creative_ids: set[str],
            studio_id: str | None,
            metrics: dict,
        ) -> dict:
            return {
                "row_type": row_type,
                "report_date": day,
                "creative_ids": (
                    ",".join(sorted(creative_ids))
                    if creative_ids and BUYER in self.blocks
                    else None
                ),
                "server_id": self.server if SERVER in self.blocks else None,
                "studio_id": studio_id if STUDIO in self.blocks else None,
                **metrics,
            }

        for studio_id, creative_ids in self.slices.items():
            entries = self.entries(studio_id)
            for day in sorted({day for _, day, _ in entries}):
                metrics = self.figures(
                    [entry for entry in entries if entry[1] == day], rounded=False
                )
                if any(metrics[metric] for metric in FEED_BY_METRIC):
                    yield make_row("detail", day, creative_ids, studio_id, metrics)
        if entries := self.total_entries():
            studio_id = None if self.level == "server" else next(iter(self.slices))
            yield make_row(
                "total",
                None,
                self.creatives,
                studio_id,
                self.figures(entries, rounded=True),
            )


def build_groups(
    mapping: Sequence[Sequence], feeds: dict[Feed, Sequence[Sequence]]
) -> list[Group]:
    """Build groups from (creative, studio, server) mapping rows given in sheet order."""
    levels = ("creative", "studio", "server")
    rows = [dict(zip(levels, map(as_id, row))) for row in mapping]
    daily_sums = {
        feed: sum_by_id_and_day(feed, feed_rows) for feed, feed_rows in feeds.items()
    }

    def get_linked_ids(level: str, key: str, target_level: str) -> set[str]:
        return {row[target_level] for row in rows if row[level] == key} - {None}

    groups = []
    for level, key in {
        [item for item in row.items() if item[1]][-1]
        for row in rows
        if any(row.values())
    }:
        first_row = next(row for row in rows if row[level] == key)
        creative_ids = get_linked_ids(level, key, "creative")
        if level != "server":
            slices = {first_row["studio"]: creative_ids}
        elif STUDIO in feeds and get_linked_ids(level, key, "studio"):
            slices = {
                studio_id: get_linked_ids("studio", studio_id, "creative")
                for studio_id in sorted(get_linked_ids(level, key, "studio"))
            }
        else:
            slices = {None: creative_ids}
        groups.append(
            Group(level, key, first_row["server"], creative_ids, slices, daily_sums)
        )
    return groups
