"""Tests for quality rule evaluation, filtering policies and rule ablations."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gapledger.llm import quality
from gapledger.llm.quality import BASE_POLICY, RULE_BITS, CURRENT_POLICY, Policy
from gapledger.storage.workspace import stored
from tests.llm import by_hand
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    uses_python_udf,
    with_edge_case_rows,
)

CLEAN_TEXT = generate_prose(1, 200)

# Synthetic texts, each corrupted so that it fails exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_prose(2, 9),
    "repeated_passages": " ".join(
        (generate_prose(3, 40) + " " + generate_prose(3, 40)).split()
    ),
    "symbol_heavy": " ".join(word + "###" for word in generate_prose(4, 50).split()),
    "duplicate_lines": "".join(
        f"{word}\nmenu\nmenu\n" for word in generate_prose(5, 40).split()
    ),
    "odd_word_length": " ".join(word * 12 for word in generate_prose(6, 50).split()),
    "shouting": generate_prose(7, 50).upper(),
    "mostly_digits": " ".join(str(1000 + 7 * i) for i in range(50)),
    "garbled": generate_prose(8, 80).replace("é", "\ufffd"),
}


def test_metrics_match_reference(spark):
    rows = with_edge_case_rows(
        [
            CLEAN_TEXT,
            *LOW_QUALITY_TEXTS.values(),
            "a " * 5,
            "a " * 6,
            generate_prose(9, 200_000) + " " + generate_prose(9, 7),
        ]
    )
    ledger_df = quality.evaluate_rules(make_documents_df(spark, rows))
    expected = [
        (doc_id, *by_hand.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert sort_rows(row[:6] for row in ledger_df.collect()) == sort_rows(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a\n", "é\t", " ", "\v", "\x1c"]), max_size=60
        ).map("".join),
        min_size=1,
    )
)
def test_ngram_windows_do_not_cross_document_boundaries(texts):
    batch = pa.array(["a a a a a", *texts, *texts])[1:]
    assert list(zip(*quality._measure_batch(batch)[:5])) == [
        by_hand.compute_quality_metrics(text) for text in texts * 2
    ]


def test_measuring_long_text_avoids_per_word_allocations():
    text = generate_prose(1, 300_000)
    batch = pa.array([text])
    tracemalloc.start()
    quality._measure_batch(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 15 * len(text)


def test_each_rule_sets_its_own_bit(spark):
    ledger_df = quality.evaluate_rules(
        make_documents_df(
            spark,
            [
                (0, CLEAN_TEXT),
                *((RULE_BITS[name], text) for name, text in LOW_QUALITY_TEXTS.items()),
            ],
        )
    )
    assert set(LOW_QUALITY_TEXTS) == set(RULE_BITS)
    assert {row.doc_id: row.failure_bits for row in ledger_df.collect()} == {
        bit: bit for bit in (0, *RULE_BITS.values())
    }


def test_keeps_text_exactly_at_threshold(spark):
    def make_text_with_repeat(n_words: int) -> str:
        return (
            "aa bb cc dd ee "
            + " ".join(f"word{i}" for i in range(n_words - 10))
            + " aa bb cc dd ee"
        )

    docs_df = make_documents_df(
        spark,
        [
            (0, generate_prose(1, 10)),
            (1, generate_prose(1, 9)),
            (2, make_text_with_repeat(50)),
            (3, make_text_with_repeat(49)),
        ],
    )
    assert {
        row.doc_id for row in quality.drop_low_quality(docs_df, BASE_POLICY).collect()
    } == {0, 2}


def test_policies_and_ablations_require_only_materialized_ledger(spark):
    texts = [
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["shouting"],
        LOW_QUALITY_TEXTS["shouting"] + " X",
        LOW_QUALITY_TEXTS["symbol_heavy"].upper(),
        "short",
    ]
    ledger_df = stored(
        quality.evaluate_rules(make_documents_df(spark, enumerate(texts)))
    )

    def count_kept(policy: Policy) -> int:
        return quality.apply_policy(ledger_df, policy).where("kept").count()

    assert (count_kept(BASE_POLICY), count_kept(CURRENT_POLICY)) == (4, 1)
    for policy in (BASE_POLICY, CURRENT_POLICY):
        ablations_df = quality.compute_rule_ablations(ledger_df, policy)
        assert not uses_python_udf(ablations_df)
        rules = {row.rule: row for row in ablations_df.collect()}
        for name, row in rules.items():
            assert row.in_policy == (name in policy.rules)
            assert row.n_docs_changed == abs(
                count_kept(Policy(3, tuple({*policy.rules} ^ {name})))
                - count_kept(policy)
            )
    assert (rules["shouting"].n_failed, rules["shouting"].n_words_changed) == (3, 101)
    assert (rules["symbol_heavy"].implied_bits, rules["garbled"].implied_bits) == (
        RULE_BITS["shouting"],
        None,
    )


def test_filter_preserves_full_rows_and_duplicates(spark):
    docs_df = make_documents_df(
        spark, with_edge_case_rows([CLEAN_TEXT, LOW_QUALITY_TEXTS["shouting"]])
    )
    expected = docs_df.where(docs_df.text == CLEAN_TEXT).collect()
    assert sort_rows(quality.drop_low_quality(docs_df).collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    ledger_df = quality.evaluate_rules(make_documents_df(spark, []))
    assert ledger_df.isEmpty() and quality.compute_rule_ablations(ledger_df).isEmpty()
