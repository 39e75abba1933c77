"""Match unmapped server IDs to groups by approximate nearest-neighbour search on daily delivery curves.

Candidate curves are partitioned by k-means into on the order of sqrt(n) cells (the inverted file index of Jegou
et al., "Product Quantization for Nearest Neighbor Search", 2011). Each query curve (flagged by `is_seeker`) is
scored exactly, but only in its nearest cells; the number of cells to probe is tuned on a sample of queries.
Pairs are never written out: a task scores a cell with one matrix product and keeps each query's best match.
Large cells are split into tiles of bounded size, all of which are scored, so skew never drops a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapledger.models.curves import collect_curves, curves_to_matrix
from gapledger.operators.frames import union_by_name
from gapledger.operators.skew import salted_join
from gapledger.spec import GROUP_COLUMNS
from gapledger.storage.workspace import materialize

_CURVE_SCHEMA = "is_seeker BOOLEAN, level STRING, key STRING, curve ARRAY<STRUCT<day: INT, value: DOUBLE>>"
_MATCH_SCHEMA = (
    "server_id STRING, group_level STRING, group_key STRING, curve_similarity DOUBLE"
)

# Limits on all data collected to the driver or sent to every task: centres, training curves and sample queries.
_MAX_CELLS = 4096
_CURVES_PER_CENTRE = 10
_TRIAL_SEEKERS = 500
# For cell assignment, days are mapped to dimensions modulo this value.
_DIMENSIONS = 366
_ROWS_PER_PRODUCT = 1000
# A match counts towards recall if its similarity is within this tolerance of the query's best.
_TOLERANCE = 0.005


def find_best_links(
    unmapped_days: DataFrame,
    group_days: DataFrame,
    *,
    min_similarity: float = 0.9,
    min_days: int = 7,
    recall: float = 0.98,
    tile_size: int = 2_000,
) -> DataFrame:
    """Match each unmapped server ID to the group without server data whose curve has the highest cosine similarity.

    Args:
        unmapped_days: `server_impressions` per unmapped `server_id` and day.
        min_days: Curves with fewer non-zero days are excluded.
        recall: Target recall, measured on the sample queries that have a match.
        tile_size: Average number of curves from each side in one matrix product.
    """
    queries = collect_curves(
        unmapped_days.where("server_impressions <> 0"),
        ["server_id"],
        "server_impressions",
    )
    queries = queries.selectExpr(
        "true AS is_seeker", "'server' AS level", "server_id AS key", "curve"
    )
    curves = materialize(
        union_by_name([queries, _candidates(group_days)]).where(
            F.size("curve") >= min_days
        )
    )
    matches = (
        _assign_tiles(assign_cells(curves, min_similarity, recall), tile_size)
        .groupBy("cell", "seeker_tile", "candidate_tile")
        .applyInArrow(_find_best_matches_in_tile, _MATCH_SCHEMA)
        .where(F.col("curve_similarity") >= min_similarity)
    )
    best_matches = matches.groupBy("server_id").agg(
        F.expr("max(struct(curve_similarity, group_level, group_key)) AS best")
    )
    return best_matches.select(
        "server_id", "best.group_level", "best.group_key", "best.curve_similarity"
    )


def assign_cells(curves: DataFrame, min_similarity: float, recall: float) -> DataFrame:
    """Assign each candidate to its nearest `cell` and replicate each query to every cell it probes."""
    candidates = curves.where("NOT is_seeker")
    sample_queries = _sample_curves(curves.where("is_seeker"), _TRIAL_SEEKERS)
    n_candidates = candidates.count()
    if not len(sample_queries) or not n_candidates:
        return curves.limit(0).withColumn("cell", F.lit(0))
    n_cells = min(math.isqrt(4 * n_candidates), _MAX_CELLS)
    centres = _k_means(
        _project_curves(_sample_curves(candidates, _CURVES_PER_CENTRE * n_cells)),
        n_cells,
    )
    n_probes = _estimate_probe_count(
        sample_queries, candidates, centres, min_similarity, recall
    )

    def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rankings = zip(
                _rank_centres(batch["curve"], centres), batch["is_seeker"].to_pylist()
            )
            yield batch.append_column(
                "cells",
                pa.array(
                    [
                        cells[: n_probes if is_query else 1]
                        for cells, is_query in rankings
                    ]
                ),
            )

    assigned_curves = materialize(
        curves.mapInArrow(add_cells, f"{_CURVE_SCHEMA}, cells ARRAY<BIGINT>")
    )
    return assigned_curves.withColumn("cell", F.explode("cells")).drop("cells")


def _candidates(group_days: DataFrame) -> DataFrame:
    """Return the buyer curves of groups with no server data, deduplicated by peak-normalised curve."""
    flagged_days = group_days.withColumn(
        "served", F.bool_or("server_reported").over(Window.partitionBy(*GROUP_COLUMNS))
    )
    curves = collect_curves(
        flagged_days.where("NOT served AND buyer_requested <> 0"),
        GROUP_COLUMNS,
        "buyer_requested",
    )
    scaled_curve_sql = (
        "transform(curve, point -> struct(point.day, point.value / peak AS value))"
    )
    return (
        curves.withColumn(
            "peak", F.expr("greatest(array_max(curve.value), -array_min(curve.value))")
        )
        .groupBy(F.expr(f"sort_array({scaled_curve_sql}) AS curve"))
        .agg(F.expr("min(struct(group_level AS level, group_key AS key)) AS owner"))
        .selectExpr("false AS is_seeker", "owner.*", "curve")
    )


def _sample_curves(curves: DataFrame, size: int) -> pa.Array:
    return (
        curves.orderBy(F.xxhash64("level", "key"))
        .limit(size)
        .toArrow()["curve"]
        .combine_chunks()
    )


def _k_means(points: np.ndarray, n_centres: int) -> np.ndarray:
    centres = points[:n_centres].copy()
    for _ in range(8):
        chunks = np.array_split(points, len(points) // _ROWS_PER_PRODUCT + 1)
        assignments = np.concatenate(
            [(chunk @ centres.T).argmax(axis=1) for chunk in chunks]
        )
        centres *= 1e-6
        np.add.at(centres, assignments, points)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)
    return centres


def _estimate_probe_count(
    sample_queries: pa.Array,
    candidates: DataFrame,
    centres: np.ndarray,
    min_similarity: float,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach `recall` by scoring the sample queries against all candidates."""
    ranks = _rank_centres(sample_queries, centres).argsort(axis=1)

    def score_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_scores = np.full(ranks.shape[::-1], -1.0)
        for batch in _split_batches(batches):
            _, unit_vectors = _normalised_matrix(
                pa.concat_arrays(
                    [sample_queries.cast(batch["curve"].type), batch["curve"]]
                )
            )
            cells = _rank_centres(batch["curve"], centres)[:, 0]
            np.maximum.at(
                best_scores,
                cells,
                unit_vectors[len(sample_queries) :]
                @ unit_vectors[: len(sample_queries)].T,
            )
        cell_idx, query_idx = np.nonzero(
            best_scores
            >= np.maximum(best_scores.max(axis=0) - _TOLERANCE, min_similarity)
        )
        yield pa.record_batch(
            {
                "trial": query_idx,
                "rank": ranks[query_idx, cell_idx],
                "similarity": best_scores[cell_idx, query_idx],
            }
        )

    scores = candidates.select("curve").mapInArrow(
        score_cells, "trial BIGINT, rank BIGINT, similarity DOUBLE"
    )
    scores = scores.groupBy("trial", "rank").agg(
        F.expr("max(similarity) AS similarity")
    )
    scores = scores.withColumn(
        "best", F.max("similarity").over(Window.partitionBy("trial"))
    )
    probe_counts = (
        scores.where(f"similarity >= best - {_TOLERANCE}")
        .groupBy("trial")
        .agg(F.min("rank") + 1)
        .collect()
    )
    return int(
        np.quantile(
            [count for _, count in probe_counts] or [1], recall, method="higher"
        )
    )


def _rank_centres(curves: pa.Array, centres: np.ndarray) -> np.ndarray:
    return np.argsort(-_project_curves(curves) @ centres.T, axis=1, kind="stable")


def _project_curves(curves: pa.Array) -> np.ndarray:
    calendar, unit_vectors = _normalised_matrix(curves)
    projected = np.zeros((_DIMENSIONS, len(curves)))
    np.add.at(projected, calendar % _DIMENSIONS, unit_vectors.T)
    return projected.T


def _normalised_matrix(
    curves: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    calendar, matrix = curves_to_matrix(curves)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return calendar, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            yield batch.slice(start, _ROWS_PER_PRODUCT)


def _assign_tiles(assigned_curves: DataFrame, tile_size: int) -> DataFrame:
    """Split each cell that has both queries and candidates into tiles, so each pair falls in exactly one tile."""
    tile_counts = assigned_curves.groupBy("cell").agg(
        F.expr(f"ceil(count_if(is_seeker) / {tile_size}) AS n_seeker_tiles"),
        F.expr(f"ceil(count_if(NOT is_seeker) / {tile_size}) AS n_candidate_tiles"),
    )
    tiles = salted_join(
        assigned_curves,
        tile_counts.where("n_seeker_tiles > 0 AND n_candidate_tiles > 0"),
        ["cell"],
    )
    for side, side_predicate in (
        ("seeker", "is_seeker"),
        ("candidate", "NOT is_seeker"),
    ):
        hashed_tile_sql = f"array(pmod(xxhash64(key), n_{side}_tiles))"
        all_tiles_sql = f"sequence(0L, n_{side}_tiles - 1)"
        tiles = tiles.withColumn(
            f"{side}_tile",
            F.explode(
                F.expr(f"if({side_predicate}, {hashed_tile_sql}, {all_tiles_sql})")
            ),
        )
    return tiles


def _find_best_matches_in_tile(tile: pa.Table) -> pa.Table:
    is_query = tile["is_seeker"].to_numpy()
    query_idx = np.flatnonzero(is_query)
    candidate_idx = np.flatnonzero(~is_query)
    _, unit_vectors = _normalised_matrix(tile["curve"])
    if len(candidate_idx):
        best_idx = candidate_idx[
            (unit_vectors[query_idx] @ unit_vectors[candidate_idx].T).argmax(axis=1)
        ]
    else:
        query_idx = best_idx = candidate_idx
    return pa.table(
        {
            "server_id": tile["key"].take(query_idx),
            "group_level": tile["level"].take(best_idx),
            "group_key": tile["key"].take(best_idx),
            "curve_similarity": np.minimum(
                (unit_vectors[query_idx] * unit_vectors[best_idx]).sum(axis=1), 1
            ),
        }
    )
