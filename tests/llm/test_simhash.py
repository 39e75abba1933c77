"""Tests for SimHash fingerprinting and clustering, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest

from gapledger.llm import hamming
from gapledger.llm.hamming import cluster_fingerprints
from gapledger.llm.sieve import split_by_bloom_filter
from gapledger.llm.simhash import SimHash, drop_near_duplicates, find_near_duplicates
from tests.llm import by_hand
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)

ORIGINAL_TEXT = generate_prose(1, 1500)
TEXTS = [
    ORIGINAL_TEXT,
    ORIGINAL_TEXT + " more",
    ORIGINAL_TEXT.replace("a", "A"),
    "a b c d e",
    "A  b",
    "a b",
    generate_prose(2, 40_000),
]
ROWS = with_edge_case_rows(
    TEXTS + [generate_prose(seed, 30) for seed in range(3, 40)]
) + [(None, "no ID"), (0, "a shared ID")]


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def assert_cluster_roots(spark, values, max_distance: int, **options) -> None:
    fingerprints = set(map(signed, values))
    roots_df = cluster_fingerprints(
        spark.createDataFrame(list(zip(fingerprints)), "fingerprint long"),
        max_distance,
        **options,
    )
    expected = [
        (member, min(cluster))
        for cluster in by_hand.groups(fingerprints, max_distance)
        for member in cluster - {min(cluster)}
    ]
    assert sort_rows(roots_df.collect()) == sort_rows(expected)


def test_assigns_fingerprint_and_min_doc_id_of_cluster(spread_spark):
    fingerprints = [(doc_id, by_hand.compute_simhash(text)) for doc_id, text in ROWS]
    expected = []
    for cluster in by_hand.groups((value for _, value in fingerprints), 4):
        members = [
            (doc_id, signed(value))
            for doc_id, value in fingerprints
            if value in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id, len(members)) for member in members]
    actual = find_near_duplicates(make_documents_df(spread_spark, ROWS)).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert {row.component_id for row in actual if row.doc_id in (1, 2)} == {0}


def test_shingles_span_chunk_boundaries():
    texts = [
        separator.join(words)
        for separator in (" " * 70_000, f" {'X' * 65_533} ")
        for words in ("a", "ab", "abc", "abcdefg")
    ]
    [actual] = SimHash().fingerprints(pa.array(texts))
    assert actual.tolist() == [signed(by_hand.compute_simhash(text)) for text in texts]


def test_hashing_long_text_has_low_peak_memory():
    text = generate_prose(1, 500_000)
    batch = pa.array([text])
    tracemalloc.start()
    SimHash().fingerprints(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * len(text)


def test_links_pairs_regardless_of_which_bytes_differ(spark):
    rng, values = random.Random(1), []
    for positions in [*combinations(range(8), 4), *combinations(range(8), 5)]:
        values += [
            base := rng.getrandbits(64),
            base ^ sum(1 << 8 * pos + rng.randrange(8) for pos in positions),
        ]
    assert_cluster_roots(spark, [*values, 0, 0b11111], 4)


@pytest.mark.parametrize("max_distance", [0, 2, 4, 6])
def test_clustering_handles_skewed_buckets_and_long_chains(
    spread_spark, max_distance, monkeypatch
):
    monkeypatch.setattr(hamming, "_PAIRS_PER_STEP", 500)
    monkeypatch.setattr(hamming, "_LINKS_PER_TASK", 200)
    rng = random.Random(2)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    neighbors = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
        for _ in range(600)
    ]
    for _ in range(300):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 4)))
    assert_cluster_roots(spread_spark, neighbors + chain, max_distance, tile_rows=50)


def test_dense_cluster_is_connected_without_comparing_tile_pairs(spark, monkeypatch):
    tile_pair_dfs = []
    original_tile_pairs = hamming._tile_pairs
    monkeypatch.setattr(
        hamming,
        "_tile_pairs",
        lambda *args: tile_pair_dfs.append(original_tile_pairs(*args))
        or tile_pair_dfs[0],
    )
    fingerprint_expr = " | ".join(
        f"shiftleft(bigint(getbit(id, {bit})), {4 * bit})" for bit in range(15)
    )
    roots_df = cluster_fingerprints(
        spark.range(1 << 15).selectExpr(f"{fingerprint_expr} AS fingerprint"),
        4,
        tile_rows=1000,
    )
    assert roots_df.groupBy("root").count().collect() == [(0, (1 << 15) - 1)]
    assert tile_pair_dfs[0].isEmpty()


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    clusters = by_hand.groups((by_hand.compute_simhash(text) for _, text in ROWS), 4)
    assert deduplicated_df.dtypes == docs_df.dtypes and set(rows) <= set(
        docs_df.collect()
    )
    fingerprints = {by_hand.compute_simhash(row.text) for row in rows}
    assert len(rows) == len(clusters) and all(
        cluster & fingerprints for cluster in clusters
    )
    assert (0, ORIGINAL_TEXT) in {row[:2] for row in rows}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20)
    )
    assert candidates_df.where("id % 20 = 0").count() == 1000
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 1300


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
