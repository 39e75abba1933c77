"""Impute ad server impressions for days with no server data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapledger.operators.ordering import with_global_row_number
from gapledger.spec import DAY, GROUP_COLUMNS
from gapledger.storage.workspace import materialize

_MIN_NEARBY_DAYS = 5


def predict_impressions(
    group_days: DataFrame, hold_out_every: int = 5, nearby_days: int = 10
) -> DataFrame:
    """Predict server impressions for group days with requested impressions whose server data is missing or held out.

    A placement loses a stable share of its impressions until its configuration changes, so the model is the rolling
    median of the server-to-buyer ratio over the group's training days within `nearby_days`. It falls back to the
    group median if the window has too few days, and to the global median if the group has no training data.
    Medians are robust to outliers caused by resent or missing rows.

    Args:
        hold_out_every: Days of the month divisible by this are held out of training to measure prediction error.
    """
    case_kind_sql = f"""
        CASE WHEN NOT server_reported THEN 'missing'
             WHEN day({DAY}) % {hold_out_every} = 0 THEN 'held_out' ELSE 'training' END AS case_kind"""
    examples = materialize(
        group_days.where("buyer_requested > 0 AND server_block")
        .selectExpr(
            *GROUP_COLUMNS,
            DAY,
            case_kind_sql,
            "buyer_requested",
            "if(server_reported, server_impressions, NULL) AS server_impressions",
        )
        .withColumn(
            "ratio",
            F.expr(
                "if(case_kind = 'training', server_impressions / buyer_requested, NULL)"
            ),
        )
    )
    global_median = _median_ratio(
        examples.where("ratio IS NOT NULL").select("ratio", *GROUP_COLUMNS, DAY)
    )

    group_window = Window.partitionBy(*GROUP_COLUMNS)
    rolling_window = group_window.orderBy("day_number").rangeBetween(
        -nearby_days, nearby_days
    )
    rolling_median_sql = (
        "(nearby[int(size(nearby) DIV 2)] + nearby[int((size(nearby) - 1) DIV 2)]) / 2"
    )
    ratio = F.coalesce(
        F.expr(f"if(size(nearby) >= {_MIN_NEARBY_DAYS}, {rolling_median_sql}, usual)"),
        F.lit(global_median),
    )
    return (
        examples.withColumn("day_number", F.unix_date(DAY))
        .withColumns(
            {
                "nearby": F.collect_list("ratio").over(rolling_window),
                "usual": F.median("ratio").over(group_window),
            }
        )
        .where("case_kind <> 'training'")
        .withColumn("nearby", F.sort_array("nearby"))
        .withColumn("estimate", F.greatest(ratio, F.lit(0)) * F.col("buyer_requested"))
        .selectExpr(
            *GROUP_COLUMNS,
            DAY,
            "case_kind",
            "buyer_requested",
            "server_impressions",
            "if(estimate < double('infinity'), estimate, buyer_requested) AS predicted_impressions",
        )
    )


def _median_ratio(training_df: DataFrame) -> float:
    """Return the exact median ratio, or 1 for empty input. Ranking is range-partitioned, so no task holds all rows."""
    median_rank = (training_df.count() + 1) / 2
    ranked = with_global_row_number(training_df, training_df.columns, "place")
    return (
        ranked.where(F.abs(F.col("place") - median_rank) < 1)
        .selectExpr("coalesce(avg(ratio), 1)")
        .first()[0]
    )
