"""Predict from a group's history whether it will breach the gap limit on the next day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapledger.functions.figures import exceeds_limit, gap_pct
from gapledger.spec import DAY, GROUP_COLUMNS, MAIN_GAP
from gapledger.storage.workspace import materialize


def predict_breaches(
    group_days: DataFrame, from_day: str, limit_pct: float = 10
) -> DataFrame:
    """Predict `risk` for each example from `from_day` on, using a logistic regression trained on earlier ones.

    An example is a group day with a non-null gap on both that day and the day before. There is no minimum training
    set size. Fitting is skipped only if a class is missing, and the risk is then the group's historical breach rate.
    """
    examples = materialize(_build_examples(group_days, limit_pct))
    is_training = F.col(DAY) < F.lit(from_day).cast("date")
    risk = _fit_risk_model(examples.where(is_training))
    return examples.where(~is_training).select(
        *GROUP_COLUMNS, DAY, "breached_before", "breached", risk.alias("risk")
    )


def _build_examples(group_days: DataFrame, limit_pct: float) -> DataFrame:
    """Build labelled examples. All features lie in [0, 1] and use only preceding days to avoid target leakage."""
    group_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(DAY)
    history_window = group_window.rowsBetween(Window.unboundedPreceding, -1)

    def trailing_avg(column: str, n_days: int) -> Column:
        return F.avg(column).over(group_window.rowsBetween(-n_days, -1))

    labelled_days = (
        group_days.withColumn("gap", gap_pct(MAIN_GAP.base, MAIN_GAP.other))
        .where("gap IS NOT NULL")
        .withColumn("breached", exceeds_limit(MAIN_GAP.base, MAIN_GAP.other, limit_pct))
        .selectExpr(
            *GROUP_COLUMNS,
            DAY,
            "breached",
            "double(breached) AS label",
            f"least(abs(gap) / {2 * limit_pct}, 1) AS closeness",
            "double(NOT server_reported) AS server_silent",
            "1 / sqrt(1 + abs(buyer_requested) / 100) AS smallness",
        )
    )
    historical_breach_rate = (F.sum("label").over(history_window) + 0.25) / (
        F.count("*").over(history_window) + 0.5
    )
    features = F.array(
        historical_breach_rate,
        *(trailing_avg("label", n_days) for n_days in (1, 3, 7)),
        *(trailing_avg("closeness", n_days) for n_days in (1, 7)),
        trailing_avg("server_silent", 1),
        trailing_avg("smallness", 3),
    )
    return labelled_days.select(
        *GROUP_COLUMNS,
        DAY,
        "breached",
        "label",
        F.lag("breached").over(group_window).alias("breached_before"),
        F.datediff(DAY, F.lag(DAY).over(group_window)).alias("days_since"),
        historical_breach_rate.alias("rate_so_far"),
        features.alias("features"),
    ).where("days_since = 1")


def _fit_risk_model(training_df: DataFrame) -> Column:
    class_counts = training_df.selectExpr(
        "count_if(breached)", "count_if(NOT breached)"
    ).first()
    if not all(class_counts):
        return F.col("rate_so_far")
    estimator = LogisticRegression(regParam=1 / sum(class_counts), maxIter=25, tol=1e-4)
    model = estimator.fit(
        training_df.select("label", array_to_vector("features").alias("features"))
    )
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
