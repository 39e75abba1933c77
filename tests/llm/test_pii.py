"""Tests for PII detection. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import random

import numpy as np

from gapledger.llm.pii import SpanClassifier, find_pii, label_candidates
from gapledger.llm.weak_supervision import LabelModel
from gapledger.storage.workspace import stored
from tests.llm import by_hand
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)


def detect_pii_spans(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = (
        find_pii(make_documents_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_rule_based_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = ["a", "b.c", "@", ".", "+", "-", " ", "(", ")", "😀"]
    fragments += ["1", "25", "255", "256", "0004", "1.2", "4111111111111111"]
    texts = [
        "😀 jo@mail.example.com, 10.0.0.1 and 4111 1111-1111 1111; +1 (555) 010-0199.",
        "a@b.c+d@e.f 999.1.1.1.1 1.2.3.4.5.6.7.8 4111111111111112 +1234567 +4111111111111111@x.y",
        *("".join(rng.choices(fragments, k=25)) for _ in range(2000)),
        generate_prose(1, 100_000) + " end@example.org",
    ]
    rows = with_edge_case_rows(texts)
    result = find_pii(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain]) for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, by_hand.certain_personal_data(text)) for doc_id, text in rows
    )


def test_classifier_detects_additional_pii_types_without_false_positives(spark):
    positives = {
        "write to kim [at] example [dot] org soon": (
            "email",
            "kim [at] example [dot] org",
        ),
        "please call (555) 010-0199 today": ("phone", "(555) 010-0199"),
        "my ssn is 123-45-6789": ("national_id", "123-45-6789"),
        "pay to DE89 3704 0044 0532 0130 00 now": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "amex 378282246310005": ("card", "378282246310005"),
        "who lives at 12 Maple Street with a cat": ("address", "12 Maple Street"),
        "Dear Maria Example, hello": ("name", "Maria Example"),
    }
    negatives = [
        "on 2026-01-15 it rained",
        "order 1234567890123456 left",
        "the General Public License",
        generate_prose(1, 500),
    ]
    assert detect_pii_spans(spark, [*positives, *negatives]) == [
        [span] for span in positives.values()
    ] + [[]] * len(negatives)


def test_classifier_generalizes_to_candidates_without_votes(spark):
    texts = [f"call hotline 0{300 + i} 4{i:04d}7" for i in range(60)]
    texts += [f"order batch 0{300 + i} 5{i:04d}7" for i in range(60)]
    actual = detect_pii_spans(
        spark, [*texts, "hotline 0471 998877", "batch 0471 998877"]
    )
    assert actual[-2:] == [[("phone", "0471 998877")], []]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.75)
    )
    assert np.allclose([model.share, *model.accuracies], [0.3, *accuracies], atol=0.02)


def test_label_model_accuracies_are_independent_of_sample_size(spark):
    texts = [
        f"{word} 555-010-{1000 + i}" for i in range(200) for word in ("call", "order")
    ]
    labeled_df = stored(label_candidates(make_documents_df(spark, enumerate(texts))))
    small_model, large_model = (
        SpanClassifier.fit(labeled_df, sample_size).label_models["phone"]
        for sample_size in (5, 1000)
    )
    assert np.array_equal(small_model.accuracies, large_model.accuracies)


def test_scans_long_character_runs_in_linear_time(spark):
    assert detect_pii_spans(
        spark, ["a" * 1_000_000 + "@", "7" * 1_000_000, "+1" + " " * 1_000_000]
    ) == [[], [], []]


def test_handles_empty_input(spark):
    assert find_pii(make_documents_df(spark, [])).isEmpty()
