"""Detect anomalies in each group's daily buyer-server gap: outliers, level shifts and reporting lag.

All functions take one row per group and day. Windows are partitioned by group, so partition size is
bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_pct
from gapledger.operators.trends import HAS_BOTH_SIDES
from gapledger.spec import DAY, GROUP_COLUMNS, MAIN_GAP


def detect_outlier_days(
    group_days_df: DataFrame,
    min_values: int = 7,
    mad_factor: float = 5,
    min_points: float = 1,
) -> DataFrame:
    """Return the days whose gap deviates from the group's median by more than both `mad_factor` times
    the median absolute deviation (MAD) and `min_points` percentage points."""
    group_window = Window.partitionBy(*GROUP_COLUMNS)
    return (
        _gap_series(group_days_df)
        .withColumns(
            {
                "n_values": F.count("*").over(group_window),
                "median_pct": F.median("gap").over(group_window),
            }
        )
        .where(F.col("n_values") >= min_values)
        .withColumn("distance", F.expr("abs(gap - median_pct)"))
        .withColumn("mad_pct", F.median("distance").over(group_window))
        .where(
            F.col("distance")
            > F.greatest(F.col("mad_pct") * mad_factor, F.lit(min_points))
        )
        .selectExpr(
            *GROUP_COLUMNS, DAY, f"gap AS {MAIN_GAP.name}", "median_pct", "mad_pct"
        )
    )


def detect_level_shifts(
    group_days_df: DataFrame, min_segment_days: int = 5, min_points: float = 10
) -> DataFrame:
    """Return the best change point in each group's gap series, if the two segment means differ by more
    than `min_points` and the split removes more than half of the squared error.

    The error reduction can be derived from the two means, so running sums score all splits in one pass.
    """
    day_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(DAY)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_struct = (
        "struct(shift_date, n_before, n_after, mean_before_pct, mean_after_pct)"
    )
    return (
        _gap_series(group_days_df)
        .withColumns(
            {
                "n_before": F.count("*").over(preceding_window),
                "sum_before": F.sum("gap").over(preceding_window),
                "n_all": F.count("*").over(full_window),
                "sum_all": F.sum("gap").over(full_window),
                "variance": F.var_pop("gap").over(full_window),
            }
        )
        .withColumn("n_after", F.expr("n_all - n_before"))
        .where(F.least("n_before", "n_after") >= min_segment_days)
        .selectExpr(
            "*",
            f"{DAY} AS shift_date",
            "sum_before / n_before AS mean_before_pct",
            "(sum_all - sum_before) / n_after AS mean_after_pct",
        )
        .withColumn(
            "removed",
            F.expr(
                "n_before * n_after / n_all * pow(mean_after_pct - mean_before_pct, 2)"
            ),
        )
        .where("removed > variance * n_all / 2")
        .groupBy(*GROUP_COLUMNS)
        .agg(F.expr(f"max_by({split_struct}, struct(removed, n_after)) AS best"))
        .select(*GROUP_COLUMNS, "best.*")
        .where(F.expr("abs(mean_after_pct - mean_before_pct)") > min_points)
    )


def detect_day_shifts(
    group_days_df: DataFrame, max_shift: int = 2, min_days: int = 7
) -> DataFrame:
    """Find the day offset that best aligns the server and buyer series; positive if the server lags.

    Each day's buyer count is compared with the server count `shift` days later. A day also contributes its own
    server count if the day it would be paired with is missing, so each offset's mismatch includes every count once.
    """
    day_window = Window.partitionBy(*GROUP_COLUMNS).orderBy("day_number")
    shifts = range(-max_shift, max_shift + 1)
    shifted_columns = {shift: f"server_{shift + max_shift}" for shift in shifts}
    mismatch_exprs = {
        shift: f"""sum(abs(buyer_requested - coalesce({shifted_columns[shift]}, 0))
                       + if({shifted_columns[-shift]} IS NULL, abs(server_impressions), 0))"""
        for shift in shifts
    }
    candidates = ", ".join(
        f"struct({mismatch_exprs[shift]} AS mismatch, {abs(shift)}, {shift} AS shift)"
        for shift in shifts
    )
    return (
        group_days_df.where(HAS_BOTH_SIDES)
        .withColumn("day_number", F.unix_date(DAY))
        .withColumns(
            {
                shifted_columns[shift]: F.sum("server_impressions").over(
                    day_window.rangeBetween(shift, shift)
                )
                for shift in shifts
            }
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.expr(
                "least(count_if(buyer_reported), count_if(server_reported)) AS n_days"
            ),
            F.expr(f"{mismatch_exprs[0]} AS mismatch_unshifted"),
            F.expr(f"array_min(array({candidates})) AS best"),
        )
        .where(F.col("n_days") >= min_days)
        .selectExpr(
            *GROUP_COLUMNS,
            "best.shift AS best_shift",
            "mismatch_unshifted",
            "best.mismatch AS mismatch_best",
        )
    )


def _gap_series(group_days_df: DataFrame) -> DataFrame:
    matched_df = group_days_df.where("buyer_reported AND server_reported")
    return matched_df.select(
        *GROUP_COLUMNS, DAY, gap_pct(MAIN_GAP.base, MAIN_GAP.other).alias("gap")
    ).where("gap IS NOT NULL")
