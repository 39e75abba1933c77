"""Build the reconciliation outputs: per-group reports with grand totals, and the summary."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns, rounded_pct_sql
from gapledger.operators.alignment import sum_aligned_counts, fill_missing_groups
from gapledger.operators.frames import union_by_name
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.ordering import (
    RANGE_ID_COLUMN,
    RangePartitionedWindow,
    with_global_row_number,
)
from gapledger.operators.skew import estimate_partition_count
from gapledger.spec import (
    BUYER,
    DAY,
    FEED_BY_METRIC,
    FEEDS,
    GAP_NAMES,
    GAPS,
    GROUP_COLUMNS,
    METRICS,
    OPTIONAL_COUNTS,
    SERVER,
    STUDIO,
    Feed,
)

# A slice day appears in the report unless all of its metrics are 0 or null.
_HAS_NONZERO_METRIC = (
    f"coalesce({' OR '.join(f'{metric} <> 0' for metric in METRICS)}, false)"
)

# Group report columns in output order, each mapped to the feeds whose blocks it requires.
_REQUIRED_FEEDS_BY_COLUMN: dict[str, tuple[Feed, ...]] = {
    DAY: (),
    "creative_ids": (BUYER,),
    "server_id": (SERVER,),
    "studio_id": (STUDIO,),
    **{metric: (feed,) for metric, feed in FEED_BY_METRIC.items()},
    **{gap.name: (FEED_BY_METRIC[gap.base], FEED_BY_METRIC[gap.other]) for gap in GAPS},
}
REPORT_COLUMNS = tuple(_REQUIRED_FEEDS_BY_COLUMN)

# Totals and gaps included in the summary, in output order.
_SUMMARY_METRICS = (
    "buyer_requested",
    "buyer_shown",
    "buyer_clicks",
    "buyer_raw_clicks",
    "server_impressions",
    "server_invalid_impressions",
    "server_total_impressions",
    "server_clicks",
    "server_invalid_clicks",
    "server_total_clicks",
    "studio_loaded",
    "studio_rendered",
    "studio_clicks",
)
_SUMMARY_GAPS = tuple(gap for gap in GAPS if gap.base in BUYER.metrics)


@dataclass(frozen=True)
class Reports:
    """Reports for all groups, built from their aligned slice days.

    Attributes:
        slice_totals: One row per slice with daily data, split into `n_ranges` range partitions in report order.
    """

    hierarchy: Hierarchy
    slice_days: DataFrame
    slice_totals: RangePartitionedWindow
    n_ranges: int

    @classmethod
    def of(cls, hierarchy: Hierarchy, slice_days: DataFrame) -> Reports:
        """Eagerly aggregate totals per slice. `slice_days` is read again later, so it should be materialized."""
        totals = slice_days.groupBy(hierarchy.slice_columns).agg(
            F.expr(f"count_if({_HAS_NONZERO_METRIC}) AS n_listed"),
            *sum_aligned_counts(),
        )
        n_ranges = estimate_partition_count(slice_days)
        return cls(
            hierarchy,
            slice_days,
            RangePartitionedWindow.of(totals, hierarchy.group_key, "pool_id", n_ranges),
            n_ranges,
        )

    def group_totals(self) -> DataFrame:
        """Return the metric totals and detail row count, `n_listed`, for each group with at least one slice day."""
        studio_id = F.expr("if(group_level = 'server', NULL, studio_id) AS studio_id")
        return self.slice_totals.rows.groupBy(
            *self.hierarchy.group_columns, studio_id
        ).agg(
            F.expr("sum(n_listed) AS n_listed"),
            F.max(RANGE_ID_COLUMN).alias(RANGE_ID_COLUMN),
            *sum_aligned_counts(across_slices=True),
        )

    def summary(self) -> DataFrame:
        return summary(
            fill_missing_groups(self.hierarchy, self.group_totals()),
            self.hierarchy.scope,
        )

    def rows(
        self, *, list_creatives: bool = True, absent_counts: DataFrame | None = None
    ) -> DataFrame:
        """Return the detail rows and total row of every group, numbered and ordered by `row_pos`.

        A row's number is its position within its slice plus the row count of all preceding slices, so no task
        needs to hold a whole group. Rows are shuffled to their slice's range partition, where a single sort both
        numbers the days and orders the whole report. A slice's creative list is shuffled only once, on a
        header row with a null date, and is forward-filled to the daily rows after that sort.

        Args:
            list_creatives: If false, `creative_ids` is left null. Use this for mappings in which a placement
                has too many creatives to list in one cell.
            absent_counts: For each scope, an array `absent_counts` of optional counts to report as null.
        """
        hierarchy = self.hierarchy
        slices, groups = (
            self.slice_totals.with_sum_before("rows_before", "n_listed").rows,
            self.group_totals(),
        )
        slices = slices.where("n_listed > 0")
        if list_creatives:
            slices, groups = hierarchy.with_slice_creative_ids(
                slices
            ), hierarchy.with_group_creative_ids(groups)
        else:
            slices, groups = (
                df.selectExpr("*", "string(NULL) AS creative_ids")
                for df in (slices, groups)
            )
        if absent_counts is None:
            slices, groups = (
                df.selectExpr("*", "array() AS absent_counts")
                for df in (slices, groups)
            )
        else:
            slices, groups = (
                df.join(absent_counts, list(hierarchy.scope)) for df in (slices, groups)
            )

        slice_key = [*hierarchy.group_key, "pool_id"]
        header_columns = ["rows_before", "creative_ids", "absent_counts"]
        details = self.slice_totals.locate(self.slice_days.where(_HAS_NONZERO_METRIC))
        rows = union_by_name(
            [
                details.selectExpr("*", "'detail' AS row_type", "true AS shown"),
                slices.selectExpr(
                    *slice_key, RANGE_ID_COLUMN, *header_columns, "'detail' AS row_type"
                ),
                groups.selectExpr(
                    "*",
                    "'total' AS row_type",
                    "true AS shown",
                    "n_listed AS rows_before",
                ),
            ]
        )
        partition_columns = [
            RANGE_ID_COLUMN,
            *hierarchy.group_key,
            "row_type",
            "pool_id",
        ]
        running_window = (
            Window.partitionBy(partition_columns)
            .orderBy(DAY)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rounded_total_gaps = {
            gap: F.expr(f"if(row_type = 'total', {rounded_pct_sql(gap)}, {gap})")
            for gap in GAP_NAMES
        }
        return (
            rows.repartitionById(self.n_ranges, RANGE_ID_COLUMN)
            .withColumns(
                {
                    "row_pos": F.first("rows_before").over(running_window)
                    + F.count("shown").over(running_window),
                    "creative_ids": F.nth_value("creative_ids", 1).over(running_window),
                    "absent_counts": F.nth_value("absent_counts", 1).over(
                        running_window
                    ),
                }
            )
            .where("shown")
            .sortWithinPartitions(*partition_columns, DAY)
            .withColumns(gap_columns())
            .withColumns(rounded_total_gaps)
            .selectExpr(
                *hierarchy.group_key,
                "row_pos",
                "row_type",
                *(
                    f"if({is_shown(column)}, {column}, NULL) AS {column}"
                    for column in _REQUIRED_FEEDS_BY_COLUMN
                ),
            )
        )


def summary(group_totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each group's source presence flags, totals and overall gaps.

    The server is present if it has data for the group; the studio and the buyer if the group has their block.
    """
    return group_totals.selectExpr(
        *scope,
        *GROUP_COLUMNS,
        "server_reported AS server_present",
        "studio_block AS studio_present",
        "buyer_block AS buyer_present",
        *_SUMMARY_METRICS,
    ).withColumns(gap_columns(_SUMMARY_GAPS, rounded=True))


def with_group_position(groups: DataFrame) -> DataFrame:
    """Sort a table with one row per group lexicographically by key, then level, and add the row number `group_pos`."""
    other_columns = [column for column in groups.columns if column not in GROUP_COLUMNS]
    return with_global_row_number(
        groups, ["group_key", "group_level"], "group_pos"
    ).selectExpr(*GROUP_COLUMNS, "group_pos", *other_columns)


def get_dependent_columns(feed: Feed) -> list[str]:
    """Return the report and summary columns that depend on `feed`."""
    return [
        f"{feed.name}_present",
        *(
            column
            for column, feeds in _REQUIRED_FEEDS_BY_COLUMN.items()
            if feed in feeds
        ),
    ]


def nullify_unused_studio_columns(
    summaries: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Set the studio columns to null for each scope in `summaries` where no group has a studio block."""
    scope = list(hierarchy.scope)
    studio_usage = hierarchy.mapping.groupBy(scope).agg(
        F.expr("bool_or(studio_supplied AND studio_id IS NOT NULL) AS studio_in_use")
    )
    studio_columns = set(get_dependent_columns(STUDIO))
    columns = [
        f"if(studio_in_use, {name}, NULL) AS {name}" if name in studio_columns else name
        for name in summaries.columns
    ]
    return summaries.join(studio_usage, scope).selectExpr(*columns)


def get_applicable_columns() -> Column:
    """Return an array of the report column names that apply to a group, given its blocks and `absent_counts`."""
    name_exprs = (
        f"if({is_shown(column)}, '{column}', NULL)"
        for column in _REQUIRED_FEEDS_BY_COLUMN
    )
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def with_blocks(report: DataFrame, absent_counts: Collection[str] = ()) -> DataFrame:
    """Add the group's block flags and `absent_counts` to final report rows, inferring them from null values."""
    absent_exprs = [
        f"if({count} IS NULL OR {count in absent_counts}, '{count}', '')"
        for count in OPTIONAL_COUNTS
    ]
    block_exprs = (f"{feed.lead} IS NOT NULL AS {feed.block}" for feed in FEEDS)
    return report.selectExpr(
        "*", *block_exprs, f"array({', '.join(absent_exprs)}) AS absent_counts"
    )


def get_group_report(
    report: DataFrame,
    group_level: str,
    group_key: str,
    absent_counts: Collection[str] = (),
) -> DataFrame:
    """Return one group's rows in order, with only its applicable columns. The last row, with no date, is the total.

    Args:
        report: The report rows of one reconciliation.
        absent_counts: Count columns that were missing from the inputs and appear as 0 in the report.
    """
    rows = report.where(
        (F.col("group_level") == group_level) & (F.col("group_key") == group_key)
    )
    layout = (
        with_blocks(rows.where("row_type = 'total'"), absent_counts)
        .select(get_applicable_columns())
        .first()
    )
    if layout is None:
        raise KeyError(f"there is no report for the {group_level} group '{group_key}'")
    return rows.orderBy("row_pos").select(layout[0])


def is_shown(column: str) -> str:
    """Return a SQL predicate for whether a group's report includes `column`, given its blocks and `absent_counts`."""
    conditions = [feed.block for feed in _REQUIRED_FEEDS_BY_COLUMN[column]]
    if column in OPTIONAL_COUNTS:
        conditions.append(f"NOT array_contains(absent_counts, '{column}')")
    return " AND ".join(conditions) or "true"
