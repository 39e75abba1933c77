"""Domain model for a reconciliation: the three feeds, their metrics and the gaps between them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """Schema of one source system's daily export.

    Attributes:
        name: Role of the source system.
        level: ID granularity at which the feed reports.
        id_header: Export header of the ID column.
        lead: Primary count used to measure the feed's volume.
        count_headers: Mapping from count column to its export header.
        gross_counts: Mapping from derived metric to the count columns summed to compute it.
    """

    name: str
    level: str
    id_header: str
    lead: str
    count_headers: Mapping[str, str] = field(compare=False)
    gross_counts: Mapping[str, tuple[str, ...]] = field(
        default_factory=dict, compare=False
    )

    @property
    def id_column(self) -> str:
        return f"{self.level}_id"

    @property
    def counts(self) -> tuple[str, ...]:
        return tuple(self.count_headers)

    @property
    def metrics(self) -> tuple[str, ...]:
        return (*self.count_headers, *self.gross_counts)

    @property
    def cells(self) -> tuple[str, ...]:
        """Names of the feed's date, ID and count columns."""
        return (DAY, self.id_column, *self.counts)

    @property
    def supplied(self) -> str:
        """Flag column: the feed is an input to the reconciliation, even if it is empty."""
        return f"{self.name}_supplied"

    @property
    def block(self) -> str:
        """Flag column: the feed is supplied and the group has an ID for it, with or without data."""
        return f"{self.name}_block"

    @property
    def reported(self) -> str:
        """Flag column: at least one valid feed row contributed to the metrics, even if all its counts are zero."""
        return f"{self.name}_reported"


@dataclass(frozen=True)
class Gap:
    """The difference between two metrics as a percentage of `base`. Positive when `base` exceeds `other`."""

    name: str
    base: str
    other: str


DAY = "report_date"
DATE_HEADER = "Date"
GROUP_COLUMNS = ("group_level", "group_key")

# Absolute tolerance for comparing sums, since floating-point rounding depends on summation order.
SUM_TOLERANCE = 1e-6

BUYER = Feed(
    name="buyer",
    level="creative",
    id_header="Creative ID",
    lead="buyer_requested",
    count_headers={
        "buyer_requested": "Requested",
        "buyer_shown": "Shown",
        "buyer_clicks": "Clicks",
        "buyer_raw_clicks": "Raw Clicks",
        "buyer_wins": "Wins",
    },
)
SERVER = Feed(
    name="server",
    level="server",
    id_header="Server ID",
    lead="server_impressions",
    count_headers={
        "server_impressions": "Impressions",
        "server_clicks": "Clicks",
        "server_invalid_clicks": "Invalid Clicks",
        "server_invalid_impressions": "Invalid Impressions",
    },
    gross_counts={
        "server_total_impressions": (
            "server_impressions",
            "server_invalid_impressions",
        ),
        "server_total_clicks": ("server_clicks", "server_invalid_clicks"),
    },
)
STUDIO = Feed(
    name="studio",
    level="studio",
    id_header="Studio ID",
    lead="studio_loaded",
    count_headers={
        "studio_requested": "Requested",
        "studio_loaded": "Loaded",
        "studio_rendered": "Rendered",
        "studio_clicks": "Clicks",
    },
)

# The feeds in report column order, and in hierarchy order from leaf to root.
FEEDS = (BUYER, SERVER, STUDIO)
FEEDS_BOTTOM_UP = (BUYER, STUDIO, SERVER)

ID_COLUMNS = tuple(feed.id_column for feed in FEEDS_BOTTOM_UP)
COUNTS = tuple(count for feed in FEEDS for count in feed.counts)
METRICS = tuple(metric for feed in FEEDS for metric in feed.metrics)
LEADS = tuple(feed.lead for feed in FEEDS)
BLOCKS = tuple(feed.block for feed in FEEDS)
FEED_BY_METRIC = {metric: feed for feed in FEEDS for metric in feed.metrics}

# Counts that many exports omit. When missing, they default to 0 but are excluded from per-group reports.
OPTIONAL_COUNTS = (
    "server_invalid_clicks",
    "server_invalid_impressions",
    "studio_clicks",
)

GAPS = (
    Gap("requested_vs_server_pct", "buyer_requested", "server_impressions"),
    Gap("shown_vs_server_pct", "buyer_shown", "server_impressions"),
    Gap("requested_vs_server_total_pct", "buyer_requested", "server_total_impressions"),
    Gap("shown_vs_server_total_pct", "buyer_shown", "server_total_impressions"),
    Gap("clicks_vs_server_pct", "buyer_clicks", "server_clicks"),
    Gap("raw_clicks_vs_server_total_pct", "buyer_raw_clicks", "server_total_clicks"),
    Gap("requested_vs_studio_pct", "buyer_requested", "studio_loaded"),
    Gap("clicks_vs_studio_pct", "buyer_clicks", "studio_clicks"),
    Gap("studio_loaded_vs_server_pct", "studio_loaded", "server_impressions"),
    Gap("studio_clicks_vs_server_pct", "studio_clicks", "server_clicks"),
)
GAP_NAMES = tuple(gap.name for gap in GAPS)

# The gap used in billing disputes.
MAIN_GAP = GAPS[0]


def get_gaps_for_metrics(metrics: Iterable[str]) -> tuple[Gap, ...]:
    """Return the gaps that can be computed from `metrics`, in report order."""
    available_metrics = set(metrics)
    return tuple(gap for gap in GAPS if {gap.base, gap.other} <= available_metrics)


def build_columns_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)
