"""Cluster groups with k-means on four of their overall gap metrics.

A single k-means run often converges to a poor local optimum, and restarts on the full dataset are expensive.
The data is therefore first reduced to 100 weighted centres. The restarts run on those, and the best result is
then refined on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.functions.figures import gap_columns
from gapledger.spec import GROUP_COLUMNS
from gapledger.storage.workspace import materialize

FEATURE_COLUMNS = (
    "requested_vs_server_pct",
    "requested_vs_server_total_pct",
    "clicks_vs_server_pct",
    "requested_vs_studio_pct",
)

_SUMMARY_CENTRES = 100
_RESTARTS = 30
_MAX_ITERATIONS = 100
_CONVERGED_SHARE = 0.995


def cluster_groups(
    group_totals: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return the gaps (clipped to [-100, 100]), cluster and distance to the cluster mean for each group with all
    four gaps. No cluster is empty; there are fewer than `n_clusters` only if there are fewer distinct points.
    """
    points = materialize(
        group_totals.withColumns(gap_columns())
        .dropna(subset=list(FEATURE_COLUMNS))
        .selectExpr(
            *GROUP_COLUMNS,
            *(
                f"greatest(least({feature}, 100), -100) + 0D AS {feature}"
                for feature in FEATURE_COLUMNS
            ),
        )
    )
    centres = means = np.array(
        points.select(*FEATURE_COLUMNS).distinct().limit(n_clusters + 1).collect()
    )
    if len(centres) == 0:
        return points.selectExpr("*", "0 AS cluster_id", "0D AS centre_distance")
    if len(centres) > n_clusters:
        centres, means = _refine_centres(
            points, _init_centres(points, n_clusters, seed), n_clusters
        )
    return points.withColumn(
        "cluster_id", F.expr(_nearest_centre_sql(centres))
    ).withColumn(
        "centre_distance", F.expr(f"sqrt({_squared_distances_sql(means)}[cluster_id])")
    )


def _init_centres(points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    model = KMeans(k=_SUMMARY_CENTRES, maxIter=2, seed=seed).fit(
        points.select(array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"))
    )
    centres = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(centres)], dtype=float)
    rng = np.random.default_rng(seed)
    runs = (
        _weighted_k_means(centres, weights, n_clusters, rng) for _ in range(_RESTARTS)
    )
    return np.unique(min(runs, key=lambda run: run[0])[1], axis=0)


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the summary points and return the sum of squared errors and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = points[:0], weights
    while len(centres) < n_clusters and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        membership = (
            squared_distances(centres).argmin(axis=1)
            == np.arange(len(centres))[:, None]
        ) * weights
        membership = membership[membership.any(axis=1)]
        previous_centres, centres = centres, membership @ points / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous_centres, centres):
            break
    return weights @ squared_distances(centres).min(axis=1), centres


def _refine_centres(
    points: DataFrame, centres: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points until at least `_CONVERGED_SHARE` of the assignments are unchanged.

    Returns the centres that define the clusters, and the means of those clusters.
    """
    previous_centres = None
    for _ in range(_MAX_ITERATIONS):
        unchanged_sql = (
            "false"
            if previous_centres is None
            else f"cluster_id = {_nearest_centre_sql(previous_centres)}"
        )
        clusters = sorted(
            points.withColumn("cluster_id", F.expr(_nearest_centre_sql(centres)))
            .groupBy("cluster_id")
            .agg(
                F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
                F.expr("count(*) AS n_points"),
                F.expr(f"count_if({unchanged_sql}) AS n_stayed"),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        if (
            sum(
                cluster.n_stayed - _CONVERGED_SHARE * cluster.n_points
                for cluster in clusters
            )
            >= 0
        ):
            return previous_centres, centres
        if len(clusters) == n_clusters:
            previous_centres, centres = centres, means
        else:
            farthest_point_sql = f"max_by(array({', '.join(FEATURE_COLUMNS)}), array_min({_squared_distances_sql(means)}))"
            previous_centres = None
            centres = np.vstack(
                [means, points.selectExpr(farthest_point_sql).first()[0]]
            )
    raise ArithmeticError("the clusters did not settle")


def _squared_distances_sql(centres: np.ndarray) -> str:
    """Return a SQL expression for the array of squared distances from a point to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(FEATURE_COLUMNS, centre)
        )
        for centre in centres.tolist()
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centre_sql(centres: np.ndarray) -> str:
    distances_sql = _squared_distances_sql(centres)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"
