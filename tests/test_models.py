"""Tests that validate estimates and models against exact results or held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapledger.models.breach_risk import predict_breaches
from gapledger.models.day_effects import estimate_day_factors
from gapledger.models.gap_clusters import cluster_groups
from gapledger.models.link_search import find_best_links, assign_cells
from gapledger.models.server_counts import predict_impressions
from gapledger.plans.feeds.jobs import approx_active_ids
from gapledger.plans.gaps.jobs import approx_gap_quantiles
from gapledger.spec import METRICS
from tests.support.tables import query_definitions, collect_rows

_START = date(2026, 1, 1)
_DAY_SCHEMA = "group_key STRING, report_date DATE, buyer_requested DOUBLE, server_impressions DOUBLE"


@pytest.fixture(params=["campaign", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def session(request, source, awkward):
    return request.getfixturevalue("spread_spark" if source == awkward else "spark")


@pytest.fixture(scope="module")
def campaign_days(spark, campaign):
    return spark.createDataFrame(
        query_definitions(campaign, "SELECT * FROM group_day_metrics").to_arrow_table()
    )


def _days(spark, rows):
    """Build daily group metrics from (key, day offset, requested, impressions) rows; None means not reported."""
    rows = [
        (
            key,
            _START + timedelta(int(day)),
            float(requested),
            impressions and float(impressions),
        )
        for key, day, requested, impressions in rows
    ]
    flags = [
        "'server' AS group_level",
        "true AS server_block",
        "server_impressions IS NOT NULL AS server_reported",
    ]
    return spark.createDataFrame(rows, _DAY_SCHEMA).selectExpr("*", *flags).fillna(0.0)


@pytest.mark.parametrize("max_dense_days", [0, 100])
def test_day_effects_have_zero_mean_per_connected_component(spark, max_dense_days):
    connected_rows = [
        ("a", 0, 10, 10),
        ("a", 1, 10, 20),
        ("b", 1, 10, 70),
        ("b", 2, 10, 140),
    ]
    disconnected_rows = [("c", 5, 10, 10), ("c", 6, 10, 90), ("d", 9, 10, 33)]
    factors = sorted(
        collect_rows(
            estimate_day_factors(
                _days(spark, connected_rows + disconnected_rows), max_dense_days
            )
        )
    )
    assert [factor for *_, factor in factors] == pytest.approx(
        [1 / 2, 1, 2, 1 / 3, 3, 1]
    )


def test_breach_risk_falls_back_to_group_history_without_training_data(spark):
    daily_df = _days(
        spark,
        [
            (key, day, 100, impressions)
            for key, impressions in (("bad", 50), ("good", 99))
            for day in range(3)
        ],
    )
    risks = dict(
        collect_rows(predict_breaches(daily_df, "2020-01-01"), "group_key", "risk")
    )
    assert 0 < risks["good"] < 0.5 < risks["bad"] < 1


def _compute_multistart_min_error(points: np.ndarray) -> float:
    rng, errors = np.random.default_rng(1), []
    for _ in range(100):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        errors.append(distances.min(axis=1).sum())
    return min(errors)


@pytest.mark.parametrize("n_profiles", [1, 3, 5, 6])
def test_cluster_count_matches_distinct_profiles_up_to_limit(spark, n_profiles):
    totals_df = spark.range(60).selectExpr(
        "'server' AS group_level",
        "string(id) AS group_key",
        *(f"300D AS {metric}" for metric in METRICS),
    )
    totals_df = totals_df.withColumn(
        "server_clicks", F.expr(f"200 + int(group_key) % {n_profiles} * 1e-7")
    )
    clusters = set(
        collect_rows(cluster_groups(totals_df), "clicks_vs_server_pct", "cluster_id")
    )
    assert len(clusters) == n_profiles
    assert {cluster for _, cluster in clusters} == set(range(min(n_profiles, 5)))


def _assert_finds_best_links(
    links: list[tuple], queries: list[tuple], candidates: list[tuple]
) -> int:
    """Check links against a brute-force cosine search over (name, day, value) rows; return the matchable query count."""

    def build_normalized_curves(rows: list[tuple]) -> dict:
        values_by_name = {}
        for name, day, value in rows:
            if value:
                values_by_name.setdefault(name, {})[day] = value
        series = {
            name: pd.Series(daily_values)
            for name, daily_values in values_by_name.items()
            if len(daily_values) >= 7
        }
        return {name: curve / np.linalg.norm(curve) for name, curve in series.items()}

    left, right = pd.DataFrame(build_normalized_curves(queries)).align(
        pd.DataFrame(build_normalized_curves(candidates)), axis=0
    )
    similarities = pd.DataFrame(
        np.nan_to_num(left).T @ np.nan_to_num(right), left.columns, right.columns
    )
    max_similarity = similarities.max(axis=1)
    for server_id, level, key, similarity in links:
        assert (
            0.9 <= similarity == pytest.approx(similarities.loc[server_id, level + key])
        )
    assert len({link[0] for link in links}) == len(links)
    assert sum(link[3] >= max_similarity[link[0]] - 0.01 for link in links) >= int(
        0.95 * (max_similarity >= 0.9).sum()
    )
    return (max_similarity >= 0.9).sum()


def test_link_search_maintains_recall_with_many_similar_curves(spread_spark):
    rng = np.random.default_rng(3)
    vectors = rng.lognormal(0, 1, (150, 20)) * (rng.random((150, 20)) < 0.8)
    vectors[:50] = vectors[0] * rng.normal(1, 0.2, (50, 20))
    vectors[50:60] = vectors[50] * np.arange(1, 11)[:, None]
    noisy_vectors = vectors * rng.normal(1, 0.3, vectors.shape)
    candidates = [
        (f"g{row}", day, value, None) for (row, day), value in np.ndenumerate(vectors)
    ]
    queries = [
        (f"v{row}", day, 0, float(value))
        for (row, day), value in np.ndenumerate(noisy_vectors)
    ]

    unmapped_df = _days(spread_spark, queries).withColumnRenamed(
        "group_key", "server_id"
    )
    links = collect_rows(
        find_best_links(unmapped_df, _days(spread_spark, candidates), tile_size=15)
    )
    n_matchable = _assert_finds_best_links(
        links,
        [(name, day, value) for name, day, _, value in queries],
        [("server" + name, day, value) for name, day, value, _ in candidates],
    )
    assert n_matchable > 100


def test_link_search_prunes_most_candidate_pairs(spark):
    def count_comparisons_per_query(n_candidates: int) -> float:
        rng = np.random.default_rng(4)
        start_days = rng.integers(0, 60, (n_candidates, 1))
        days = np.arange(90)
        vectors = rng.lognormal(0, 0.5, (n_candidates, 90)) * (
            (days >= start_days) & (days < start_days + 30)
        )
        vectors = np.vstack([vectors[:800] * rng.normal(1, 0.1, (800, 90)), vectors])
        curves = [
            [{"day": day, "value": value} for day, value in enumerate(row) if value]
            for row in vectors.tolist()
        ]
        curves_pdf = pd.DataFrame(
            {
                "is_seeker": np.arange(len(vectors)) < 800,
                "level": "server",
                "curve": curves,
            }
        )
        curves_pdf.insert(2, "key", curves_pdf.index.astype(str))
        schema = "is_seeker BOOLEAN, level STRING, key STRING, curve ARRAY<STRUCT<day: INT, value: DOUBLE>>"
        assignments = (
            assign_cells(spark.createDataFrame(curves_pdf, schema), 0.9, 0.98)
            .drop("curve")
            .toPandas()
        )
        queries = assignments[assignments.is_seeker]
        candidate_cells = assignments[~assignments.is_seeker].set_index("key").cell
        assert (
            candidate_cells[(queries.key.astype(int) + 800).astype(str)].values
            == queries.cell
        ).sum() >= 0.95 * 800
        return queries.cell.map(candidate_cells.value_counts()).sum() / 800

    comparisons_1k = count_comparisons_per_query(1_000)
    comparisons_10k = count_comparisons_per_query(10_000)
    assert comparisons_1k < 100 and comparisons_10k < 5 * comparisons_1k


def test_breach_risk_fits_small_training_set(spark):
    daily_df = _days(
        spark, [("flips", day, 100, 50 if day % 2 else 100) for day in range(43)]
    )
    risks = dict(
        collect_rows(
            predict_breaches(daily_df, str(_START + timedelta(39))), "breached", "risk"
        )
    )
    assert risks[False] < 0.2 and risks[True] > 0.8


def test_unseen_group_falls_back_to_uncapped_global_ratio(spark):
    rows = [(key, day, 10, 500.001) for key in "ab" for day in range(3)] + [
        ("c", 0, 10, 1),
        ("unseen", 0, 2, None),
    ]
    [(predicted,)] = collect_rows(
        predict_impressions(_days(spark, rows)), "predicted_impressions"
    )
    assert predicted == pytest.approx(100.0002, rel=1e-9)
