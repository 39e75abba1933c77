"""Score common root causes of a large gap between buyer and server.

A group's *disputed* volume is the sum of its absolute daily differences. Each cause is scored by simulating
a repair: the volume it explains is the resulting reduction in disputed volume.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import sum_columns, zero_filled_columns
from gapledger.operators.alignment import Alignment
from gapledger.operators.anomalies import detect_day_shifts
from gapledger.operators.feed_audit import copies
from gapledger.operators.feeds import summed
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.mapping import get_first_parents
from gapledger.operators.trends import HAS_BOTH_SIDES
from gapledger.spec import BUYER, DAY, GROUP_COLUMNS, SERVER, Feed
from gapledger.storage.workspace import run_concurrently, stored

# For each per-day repair, the residual difference on a day that both buyer and server report.
_DAILY_REPAIRS = {
    "mapping_fault": "own_requested - server_impressions",
    "resent_rows": "difference - resent_difference",
    "invalid_traffic": "difference - server_invalid_impressions",
    "slow_loading": "difference - never_loaded",
}
CAUSES = (
    "mapping_fault",
    "outage",
    "day_shift",
    "resent_rows",
    "invalid_traffic",
    "slow_loading",
)


def likeliest_causes(
    hierarchy: Hierarchy,
    feeds: Mapping[Feed, DataFrame],
    threshold_pct: float = 10,
    min_share: float = 0.25,
) -> DataFrame:
    """Return one row per group whose disputed volume exceeds `threshold_pct` of the larger side's volume.

    Each `<cause>_share` is the fraction of disputed volume explained by that cause alone; shares may
    overlap. `cause` names the one with the largest share, or is `unexplained` if that is below `min_share`.

    - `mapping_fault`: one side never reports the group; or counting each creative once, under the server ID
      of its first row, reduces the mismatch; or studio and server counts both exceed the buyer's on most days,
      as happens when a creative is unmapped.
    - `outage`: days reported by only one side, and isolated days on which studio and server both exceed the buyer.
    - `day_shift`: shifting the server series by one or two days reduces the mismatch.
    - `resent_rows`: deduplicating identical feed rows reduces the mismatch.
    - `invalid_traffic`: the server received the impressions and rejected them.
    - `slow_loading`: impressions were requested but not shown, or requested from the studio but not loaded.
    """
    group_days_df = stored(_build_repair_inputs(hierarchy, feeds))
    shifts_df = detect_day_shifts(group_days_df).selectExpr(
        *GROUP_COLUMNS, "mismatch_unshifted - mismatch_best AS day_shift"
    )
    share_columns = {
        f"{cause}_share": F.expr(
            f"if(one_sided, {int(cause == 'mapping_fault')}, greatest({cause}, 0) / disputed)"
        )
        for cause in CAUSES
    }
    candidates = ", ".join(
        f"struct({cause}_share AS share, {-index} AS precedence, '{cause}' AS cause)"
        for index, cause in enumerate(CAUSES)
    )
    return (
        _compute_explained_volumes(group_days_df)
        .where(F.col("disputed") * 100 > F.col("volume") * threshold_pct)
        .join(shifts_df, list(GROUP_COLUMNS), "left")
        .withColumns(share_columns)
        .withColumn("best", F.expr(f"array_max(array({candidates}))"))
        .selectExpr(
            *GROUP_COLUMNS,
            "buyer_requested",
            "server_impressions",
            "disputed",
            "disputed / volume * 100 AS disputed_pct",
            f"if(best.share < {min_share}, 'unexplained', best.cause) AS cause",
            *share_columns,
        )
    )


def _compute_explained_volumes(group_days_df: DataFrame) -> DataFrame:
    """Compute each group's disputed volume and the amount explained by each cause except `day_shift`."""
    both_reported = "buyer_reported AND server_reported"
    totals_df = group_days_df.groupBy(*GROUP_COLUMNS).agg(
        *sum_columns(["buyer_requested", "server_impressions"]),
        F.expr("sum(abs(difference)) AS disputed"),
        F.expr(
            "greatest(sum(abs(buyer_requested)), sum(abs(server_impressions))) AS volume"
        ),
        F.expr(
            "NOT (bool_or(buyer_reported) AND bool_or(server_reported)) AS one_sided"
        ),
        F.expr(f"sum(if({both_reported}, 0, abs(difference))) AS outage"),
        F.expr(f"sum(if({both_reported}, buyer_short, 0)) AS buyer_short"),
        F.expr(
            f"2 * count_if({both_reported} AND buyer_short > 0) > count_if({both_reported}) AS mostly_short"
        ),
        *(
            F.expr(
                f"sum(if({both_reported}, abs(difference) - abs({residual}), 0)) AS {cause}"
            )
            for cause, residual in _DAILY_REPAIRS.items()
        ),
    )
    return totals_df.withColumns(
        {
            "mapping_fault": F.expr(
                "greatest(mapping_fault, if(mostly_short, buyer_short, 0))"
            ),
            "outage": F.expr("outage + if(mostly_short, 0, buyer_short)"),
        }
    )


def _build_repair_inputs(
    hierarchy: Hierarchy, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return daily rows for groups with both a buyer and a server side, with the inputs for each daily repair."""
    id_sums = {feed: summed(raw_df, feed) for feed, raw_df in feeds.items()}
    hierarchy, id_sums[BUYER] = run_concurrently(
        hierarchy.mapping.sparkSession,
        hierarchy.stored_for_routing,
        partial(
            stored,
            id_sums[BUYER].select("creative_id", DAY, "buyer_requested", "buyer_shown"),
        ),
    )
    duplicate_sums = {
        feed: copies(feeds[feed], feed)
        .groupBy(feed.id_column, DAY)
        .agg(F.expr(f"sum({feed.lead} * (n_copies - 1)) AS {feed.lead}"))
        for feed in (BUYER, SERVER)
    }
    duplicates_df = Alignment(hierarchy, duplicate_sums).per_group()
    duplicates_df = duplicates_df.selectExpr(
        *GROUP_COLUMNS, DAY, "buyer_requested - server_impressions AS resent_difference"
    )

    first_parents_df = get_first_parents(hierarchy.mapping).where(
        "child_level = 'creative' AND server_id IS NOT NULL"
    )
    attributed_df = (
        hierarchy.route(
            first_parents_df.selectExpr("child_id AS creative_id", "server_id"),
            id_sums[BUYER],
            "creative_id",
        )
        .groupBy("server_id", DAY)
        .agg(F.expr("sum(buyer_requested) AS own_requested"))
    )
    group_days_df = Alignment(hierarchy, id_sums).per_group().where(HAS_BOTH_SIDES)
    group_days_df = group_days_df.selectExpr(
        *hierarchy.group_columns,
        DAY,
        "buyer_reported",
        "server_reported",
        "buyer_requested",
        "server_impressions",
        "server_invalid_impressions",
        "buyer_requested - server_impressions AS difference",
        "greatest(buyer_requested - buyer_shown, studio_requested - studio_loaded) AS never_loaded",
        "greatest(least(coalesce(studio_requested - buyer_requested, 0), -difference), 0) AS buyer_short",
    )
    return (
        hierarchy.join(
            group_days_df, attributed_df, "server_id", also_on=[DAY], how="left"
        )
        .join(duplicates_df, [*GROUP_COLUMNS, DAY], "left")
        .withColumns(zero_filled_columns(["own_requested", "resent_difference"]))
    )
