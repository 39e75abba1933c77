"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from gapledger.llm.mixing import MixConfig, mix, plan_mix
from tests.llm import by_hand
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    with_edge_case_rows,
    split_words,
)

RECIPE = MixConfig((5, 2, 1), fan_in=6)


def make_corpus_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 1200 + ["B", "a", "é", "", "\uffff", "😀", None] * 150 + ["Tiny"] * 2
    )
    rows = [
        (doc_id, "word " * rng.randint(1, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, None, "wordless"), (-2, " ", None, "a")]


def test_each_source_is_within_half_a_document_of_target(spread_spark):
    rows = make_corpus_rows()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = by_hand.compute_mixing_targets(source_sizes)
    plan = plan_mix(make_documents_df(spread_spark, rows), RECIPE).collect()
    assert sorted(row[:2] for row in plan) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    for row in plan:
        epochs = targets[row.source] / source_sizes[row.source] if row.size else 0
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies in (math.floor(epochs), math.ceil(epochs))
            and row.taken == row.copies * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes["Tiny"] == 3 * source_sizes["Tiny"]
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = make_documents_df(
        spark,
        (
            (doc_id, "word " * (50 if doc_id % 2 else 1), None, "only")
            for doc_id in range(8000)
        ),
    )
    plan_df = plan_mix(docs_df, MixConfig({"only": 1}, total_share=0.3))
    assert dict(plan_df.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 50: 0.3}, abs=0.025
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, spread_spark):
    plan = sort_rows(
        plan_mix(make_documents_df(spark, make_corpus_rows(), 1), RECIPE).collect()
    )
    assert (
        sort_rows(
            plan_mix(
                make_documents_df(spread_spark, make_corpus_rows()[::-1], 7), RECIPE
            ).collect()
        )
        == plan
    )
    reseeded_plan = plan_mix(
        make_documents_df(spark, make_corpus_rows()), MixConfig((5, 2, 1), seed=1)
    ).collect()
    assert {row[:6] for row in reseeded_plan} != {row[:6] for row in plan}


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b", None, "x"),
            (2, "a b", None, None),
            (3, "word " * 50, None, "unnamed"),
        ],
    )
    plan_df = plan_mix(docs_df, MixConfig({"x": 1, None: 1}, max_epochs=2))
    assert {row.doc_id: row.copies for row in plan_df.collect()} == {1: 2, 2: 2, 3: 0}


def test_mix_emits_planned_copies_of_each_full_row(spark):
    rows = [(*row, None, "odd") for row in with_edge_case_rows(["one two three"])] + [
        (99, "word " * 100_000, None, "long")
    ]
    docs_df = make_documents_df(
        spark, rows + [(100 + i, "a few words", None, None) for i in range(50)]
    )
    for config in (RECIPE, MixConfig({"odd": 1, None: 1}, total_share=0.001)):
        mixed_df = mix(docs_df, config)
        planned_copies = Counter()
        for row in plan_mix(docs_df, config).collect():
            planned_copies[row.doc_id] += row.copies
        actual = mixed_df.collect()
        assert mixed_df.dtypes == docs_df.dtypes and set(actual) <= set(
            docs_df.collect()
        )
        assert actual and Counter(row.doc_id for row in actual) == planned_copies


@pytest.mark.parametrize("doc_id", [7, None])
def test_source_with_only_duplicates_meets_target(spark, spread_spark, doc_id):
    rows = [(doc_id, "the same words", f"lang{i % 3}", "stuck") for i in range(600)]
    rows += [(i, "three other words", None, "varied") for i in range(100, 700)]
    config = MixConfig({"stuck": 1, "varied": 4}, fan_in=40)
    plan_df = plan_mix(make_documents_df(spark, rows), config)
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "stuck": 240,
        "varied": 960,
    }
    mixed_rows = mix(make_documents_df(spark, rows), config).collect()
    assert Counter(row.source for row in mixed_rows) == {"stuck": 240, "varied": 960}
    assert Counter(
        mix(make_documents_df(spread_spark, rows[::-1], 5), config).collect()
    ) == Counter(mixed_rows)


def test_mix_interleaves_sources(spark):
    docs_df = make_documents_df(
        spark, ((doc_id, "word", None, "ab"[doc_id // 200]) for doc_id in range(400))
    )
    sources = [row.source for row in mix(docs_df, MixConfig((1,))).collect()]
    assert (
        sum(previous != current for previous, current in zip(sources, sources[1:]))
        > 150
    )


def test_handles_empty_input(spark):
    assert mix(make_documents_df(spark, []), RECIPE).isEmpty()


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
