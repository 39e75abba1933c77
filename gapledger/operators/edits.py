"""Track mapping history: edits, versions and the links in effect on each day.

The stored mapping and its edits are both represented as *states*: a row's IDs, plus the edit ID and timestamp
that set them. Original rows have a null edit ID and timestamp, so they sort first. A deletion is a tombstone:
a state whose IDs are all null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.operators.feeds import union_lead_metrics
from gapledger.operators.mapping import with_clean_ids
from gapledger.operators.ordering import RangePartitionedWindow
from gapledger.operators.skew import bridge_join
from gapledger.spec import DAY, ID_COLUMNS, MAIN_GAP, Feed
from gapledger.storage.workspace import materialize

EDIT_SCHEMA = """
    edit_id BIGINT, row_ord BIGINT, edit_kind STRING, creative_id STRING, studio_id STRING, server_id STRING,
    edited_at TIMESTAMP_NTZ"""
STATE_SCHEMA = """
    row_ord BIGINT, creative_id STRING, studio_id STRING, server_id STRING, edited_at TIMESTAMP_NTZ,
    edit_id BIGINT"""

_IDS = ", ".join(ID_COLUMNS)


def original_states(raw_mapping_df: DataFrame) -> DataFrame:
    return with_clean_ids(raw_mapping_df).selectExpr(
        "row_ord",
        *ID_COLUMNS,
        "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at",
        "bigint(NULL) AS edit_id",
    )


def edited_states(raw_edits_df: DataFrame) -> DataFrame:
    """Convert `set` and `delete` edits to states. Other edit kinds are ignored."""
    id_exprs = (f"if(edit_kind = 'set', {name}, NULL) AS {name}" for name in ID_COLUMNS)
    edits_df = with_clean_ids(raw_edits_df.where("edit_kind IN ('set', 'delete')"))
    return edits_df.selectExpr("row_ord", *id_exprs, "edited_at", "edit_id")


def latest_states(states: DataFrame) -> DataFrame:
    """Return each row's latest state. Tombstones are kept so a late-arriving older edit cannot restore a row."""
    latest_df = states.groupBy("row_ord").agg(
        F.expr(f"max(struct(edited_at, edit_id, {_IDS})) AS latest")
    )
    return latest_df.select("row_ord", "latest.*").select(states.columns)


def build_version_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per mapping row and maximal interval of unchanged IDs.

    Intervals in which all of the row's IDs are null are omitted.
    """
    deduplicated_df = (
        states.groupBy("row_ord", "edited_at")
        .agg(F.expr(f"max_by(struct({_IDS}), struct(edit_id)) AS ids"))
        .selectExpr("row_ord", "struct(edited_at) AS moment", "ids", "ids.*")
        .withColumn("in_force", F.expr(f"int(coalesce({_IDS}) IS NOT NULL)"))
    )
    changes = (
        RangePartitionedWindow.of(deduplicated_df, ["row_ord"], "moment")
        .with_previous("ids_before", "ids")
        .where(F.expr("ids IS DISTINCT FROM ids_before"))
        .with_next("next_moment", "moment")
        .with_sum_before("versions_before", "in_force")
    )
    return changes.rows.where("in_force = 1").selectExpr(
        "row_ord",
        "int(versions_before + 1) AS version_num",
        *ID_COLUMNS,
        "moment.edited_at AS valid_from",
        "next_moment.edited_at AS valid_to",
    )


def gaps_as_mapped(
    versions_df: DataFrame, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Compute the buyer-server gap per server ID and day, using the mapping as of the end of that day."""
    daily_df = (
        union_lead_metrics(feeds)
        .groupBy("feed", "feed_id", DAY)
        .agg(F.expr("sum(lead) AS lead"))
    )
    intervals_df = materialize(_link_spans(versions_df))
    return (
        bridge_join(intervals_df, daily_df, ["feed", "feed_id"])
        .where(
            f"coalesce({DAY} >= first_day, true) AND coalesce({DAY} < end_day, true)"
        )
        .groupBy("server_id", DAY)
        .agg(
            F.expr("count_if(feed = 'buyer') AS n_creatives"),
            F.expr("sum(if(feed = 'buyer', lead, 0)) AS buyer_requested"),
            F.expr("sum(if(feed = 'server', lead, 0)) AS server_impressions"),
        )
        .withColumns(gap_columns([MAIN_GAP]))
    )


def _link_spans(versions_df: DataFrame) -> DataFrame:
    """Return non-overlapping date intervals in which a feed ID maps to a server ID; null means unbounded.

    Many mapping rows may define the same link at once. Their start and end events are netted per day first,
    so each link's window partition has at most one row per calendar day.
    """
    link_key = ["server_id", "feed", "feed_id"]
    link_window = Window.partitionBy(link_key).orderBy("first_day")
    return (
        versions_df.selectExpr(
            "*",
            "stack(2, 'server', server_id, 'buyer', creative_id) AS (feed, feed_id)",
        )
        .dropna(subset=link_key)
        .selectExpr(
            *link_key,
            "stack(2, date(valid_from), 1, date(valid_to), -1) AS (first_day, change)",
        )
        .where("change > 0 OR first_day IS NOT NULL")
        .groupBy(*link_key, "first_day")
        .agg(F.expr("sum(change) AS change"))
        .withColumns(
            {
                "n_rows": F.sum("change").over(link_window),
                "end_day": F.lead("first_day").over(link_window),
            }
        )
        .where("n_rows > 0")
        .select(*link_key, "first_day", "end_day")
    )
