"""Collect daily time series (curves) into one row each and convert them to NumPy matrices within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.spec import DAY


def collect_curves(
    daily_df: DataFrame, key: Sequence[str], value_sql: str
) -> DataFrame:
    """Return one row per key with a `curve` array of (epoch day, value) structs, its size bounded by the date range."""
    return daily_df.groupBy(*key).agg(
        F.expr(
            f"collect_list(struct(unix_date({DAY}) AS day, {value_sql} AS value)) AS curve"
        )
    )


def curves_to_points(
    curves: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of curves into three parallel arrays: row index, day and value."""
    points = pc.list_flatten(curves)
    row_indices = np.repeat(np.arange(len(curves)), pc.list_value_length(curves))
    return (
        row_indices,
        pc.struct_field(points, "day").to_numpy(),
        pc.struct_field(points, "value").to_numpy(),
    )


def curves_to_matrix(
    curves: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a dense curve-by-day matrix, with missing values filled with 0."""
    row_indices, days, values = curves_to_points(curves)
    calendar, day_indices = np.unique(days, return_inverse=True)
    matrix = np.zeros((len(curves), len(calendar)))
    matrix[row_indices, day_indices] = values
    return calendar, matrix
