"""Two-way fixed-effects model of the discrepancy in ad server counts, by group and by day.

The log ratio of server to buyer impressions is fitted by least squares as a group effect plus a day effect.
A group's effect is its mean residual after subtracting the day effects, so demeaning within groups eliminates it
and leaves one linear equation per day. The minimum-norm solution has zero mean on each connected component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.models.curves import collect_curves, curves_to_points
from gapledger.spec import DAY, GROUP_COLUMNS
from gapledger.storage.workspace import materialize

_EPSILON = 1e-11
_TOLERANCE = 1e-9
_CURVES_PER_BLOCK = 2_000


def estimate_day_factors(
    group_days: DataFrame, max_dense_days: int = 1_500
) -> DataFrame:
    """Return one row per observed day with its group count and its multiplicative effect on server counts.

    The log factors have zero mean within each set of days connected by shared groups.

    Args:
        max_dense_days: Maximum number of days for which the dense coefficient matrix is built, in a single pass
            over the data. Larger systems are solved by conjugate gradients, with one pass per iteration.
    """
    observed = group_days.where("buyer_requested > 0 AND server_impressions > 0")
    curves = materialize(
        collect_curves(
            observed, GROUP_COLUMNS, "ln(server_impressions) - ln(buyer_requested)"
        ).select("curve")
    )
    daily_stats = (
        curves.withColumn(
            "mean",
            F.expr(
                "aggregate(curve.value, 0D, (total, value) -> total + value) / size(curve)"
            ),
        )
        .selectExpr("mean", "inline(curve)")
        .groupBy("day")
        .agg(F.expr("count(*) AS n_groups"), F.expr("sum(value - mean) AS excess"))
        .toArrow()
        .sort_by("day")
    )
    calendar, n_groups, demeaned_sums = (
        column.to_numpy() for column in daily_stats.columns
    )
    if len(calendar) <= max_dense_days:
        effects = np.linalg.lstsq(
            _build_equation_matrix(curves, calendar), demeaned_sums, rcond=_EPSILON
        )[0]
    else:
        effects = _conjugate_gradients(
            partial(_multiply_distributed, curves, calendar),
            demeaned_sums,
            _TOLERANCE * n_groups,
        )
    factors = group_days.sparkSession.createDataFrame(
        daily_stats.append_column("day_factor", [np.exp(effects)])
    )
    return factors.selectExpr(
        f"date_from_unix_date(day) AS {DAY}", "n_groups", "day_factor"
    )


def _build_equation_matrix(curves: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build the coefficient matrix, which maps day effects to per-day sums of deviations from the group means."""

    def build_block_matrix(
        row_indices: np.ndarray, day_indices: np.ndarray
    ) -> np.ndarray:
        incidence = np.zeros((row_indices[-1] + 1, len(calendar)))
        incidence[row_indices, day_indices] = 1
        return (
            np.diag(incidence.sum(axis=0))
            - (incidence.T / incidence.sum(axis=1)) @ incidence
        )

    return _sum_over_blocks(curves, calendar, build_block_matrix, width=len(calendar))


def _multiply_distributed(
    curves: DataFrame, calendar: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Multiply the coefficient matrix by `effects` without materializing the matrix."""

    def multiply_block(row_indices: np.ndarray, day_indices: np.ndarray) -> np.ndarray:
        group_means = np.bincount(row_indices, effects[day_indices]) / np.bincount(
            row_indices
        )
        return np.bincount(
            day_indices, effects[day_indices] - group_means[row_indices], len(calendar)
        )[:, None]

    return _sum_over_blocks(curves, calendar, multiply_block, width=1)[:, 0]


def _sum_over_blocks(
    curves: DataFrame,
    calendar: np.ndarray,
    block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Apply `block_fn` to the row and day indices of each block of curves and sum the day-by-`width` results."""
    shape = (len(calendar), width)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _CURVES_PER_BLOCK):
                row_indices, days, _ = curves_to_points(
                    batch["curve"].slice(start, _CURVES_PER_BLOCK)
                )
                total += block_fn(row_indices, np.searchsorted(calendar, days))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    partial_sums = curves.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    totals = partial_sums.groupBy("cell").agg(F.expr("sum(value) AS value")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return matrix


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Iterate until every residual is within `tolerance`. Starting from 0 yields the minimum-norm solution."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(10 * len(rhs) + 10):
        if (abs(residual) <= tolerance).all():
            return solution
        residual_norm_sq = residual @ residual
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("the day effects did not converge")
