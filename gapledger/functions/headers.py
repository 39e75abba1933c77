"""Human-readable column headers for exported reports, summaries and warnings."""

from __future__ import annotations

from gapledger.spec import DAY, GAPS

TOTAL_LABEL = "Grand Total"

_GAPS = {gap.name: gap for gap in GAPS}
_IMPRESSION_COUNTS = ("_requested", "_shown", "_loaded", "_rendered")
_HEADER_OVERRIDES = {
    DAY: "date",
    "creative_id": "Buyer Creative ID",
    "creative_ids": "Buyer Creative ID",
    "server_id": "Server Placement ID",
    "studio_id": "Studio Placement ID",
    "buyer_wins": "Buyer Win Count",
    "n_server_ids": "Distinct Server Placements",
    "n_studio_ids": "Distinct Studio Placements",
}


def readable(column: str) -> str:
    """Return a column's display header, such as `Buyer Clicks vs Server Clicks %`."""
    if gap := _GAPS.get(column):
        return f"{readable(gap.base)} vs {readable(gap.other)} %"
    title = column.replace("_", " ").title()
    return _HEADER_OVERRIDES.get(
        column, f"{title} Impressions" if column.endswith(_IMPRESSION_COUNTS) else title
    )
