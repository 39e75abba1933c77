"""Tests for the toxicity classifier. The insults and the surrounding texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gapledger.llm import toxicity
from gapledger.llm.conv_net import ConvNet, ConvNetConfig, HashedTexts
from gapledger.llm.toxicity import (
    SamplingConfig,
    flag_toxic,
    language_thresholds,
    train_classifier,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)

SMALL_MODEL_CONFIG = ConvNetConfig(n_buckets=1 << 16)
INSULTS = ["numbskull", "Blockhead!", "nitwit,"]


def generate_text_with_phrase(seed: int, phrase: str) -> str:
    words = generate_prose(seed, 40).split()
    words.insert(random.Random(seed).randrange(41), phrase)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_classifies_held_out_texts_of_any_length(spark):
    texts = [
        generate_text_with_phrase(seed, INSULTS[seed % 3] if seed % 4 == 0 else "")
        for seed in range(600)
    ]
    rows = with_edge_case_rows(
        [*texts, generate_prose(1, 150_000) + " nitwit", generate_prose(2, 150_000)]
    )
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)] + [
        (0, 0),
        (None, 1),
        (401, None),
        (10**6, 1),
    ]
    result = flag_toxic(
        make_documents_df(spark, rows),
        make_labels_df(spark, labels),
        design=SMALL_MODEL_CONFIG,
    ).collect()
    expected = [
        (doc_id, doc_id is None or (doc_id % 4 == 0 and doc_id <= 600))
        for doc_id, _ in rows
    ]
    assert sort_rows((row.doc_id, row.flagged) for row in result) == sort_rows(expected)
    assert all(0 <= row.score <= 1 for row in result)


def test_wide_filters_learn_word_order():
    texts = [
        generate_text_with_phrase(seed, "get lost" if seed % 2 else "lost get")
        for seed in range(900)
    ]
    labels = np.arange(900) % 2
    model = ConvNet.train(
        HashedTexts.of(texts[:700], 1 << 16),
        labels[:700],
        ConvNetConfig(n_buckets=1 << 16, min_steps=1000),
    )
    assert ((model.scores(texts[700:]) >= 0.5) == labels[700:]).mean() > 0.95


def test_tokenizes_long_text_without_dropping_words():
    text = f"{generate_prose(1, 30_000)} {'x' * 70_000} {'ΟΔΟΣ.Σ ' * 20_000}"
    vocabulary = {}
    expected = [
        vocabulary.setdefault(word, len(vocabulary))
        for word in re.findall(r"\w+", text.lower())
    ]
    assert HashedTexts.of([text], 512).texts[0].tolist() == expected


def test_gradients_match_finite_differences():
    texts = ["one two three four", "five", "", "six one"]
    labels = np.array([1, 0, 1, 1])
    model = ConvNet(ConvNetConfig(n_buckets=512, filters_per_width=2))
    hashed = HashedTexts.of(texts, 512)
    for name in ("embeddings", "filters", "biases", "output", "offset"):
        setattr(model, name, getattr(model, name).astype(float))
    model.embeddings *= 50
    dense_grads, embedding_rows, word_grads = model.gradients(
        [hashed.buckets[words] for words in hashed.texts], labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, embedding_rows, word_grads[:, None])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.scores(texts))).mean()

    for param, gradient in zip(
        [model.filters, model.biases, model.output, model.offset, model.embeddings],
        [*dense_grads, embedding_grads],
    ):
        loss_before = compute_loss()
        param += 1e-6 * gradient
        assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
            (gradient**2).sum(), rel=1e-2
        )


def test_training_respects_sample_limits_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    sampled_labels, original_train = [], ConvNet.train
    monkeypatch.setattr(
        ConvNet,
        "train",
        lambda *args: sampled_labels.append(args[1]) or original_train(*args),
    )
    rows = [
        (seed, generate_text_with_phrase(seed, "nitwit" * (seed % 2)).ljust(400))
        for seed in range(200)
    ]
    labels_df = make_labels_df(spark, ((seed, seed % 2) for seed in range(200)))
    model_config = ConvNetConfig(n_buckets=512, min_steps=5)
    models = [
        train_classifier(
            make_documents_df(spark, rows, n_partitions),
            labels_df,
            SamplingConfig(30),
            model_config,
        )
        for n_partitions in (1, 4)
    ]
    train_classifier(
        make_documents_df(spark, rows),
        labels_df,
        SamplingConfig(30, bytes_per_class=4000),
        model_config,
    )
    assert [np.bincount(sample).tolist() for sample in sampled_labels] == [
        [30, 30],
        [30, 30],
        [9, 9],
    ]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)


def test_thresholds_are_tuned_per_language(spark):
    scores_by_lang = {"timid": (0.1, 0.3), "eager": (0.7, 0.9), None: (0.1, 0.9)}
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    schema = "doc_id long, lang string, score double"
    scores_df = spark.createDataFrame(
        [(doc_id, *row[:2]) for doc_id, row in enumerate(rows)], schema
    )
    thresholds_df = language_thresholds(
        scores_df,
        make_labels_df(spark, ((doc_id, row[2]) for doc_id, row in enumerate(rows))),
    )
    assert dict(thresholds_df.collect()) == {"timid": 0.3, "eager": 0.705, None: 0.5}


def test_thresholds_are_tuned_on_out_of_sample_scores(spark, monkeypatch):
    captured_args = []
    monkeypatch.setattr(
        toxicity,
        "language_thresholds",
        lambda *args: captured_args.extend(args) or language_thresholds(*args),
    )
    # The labels are unrelated to the text content, and each text appears under two IDs.
    docs_df = make_documents_df(
        spark, ((doc_id, generate_prose(doc_id % 200, 30)) for doc_id in range(400))
    )
    result_df = flag_toxic(
        docs_df,
        make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(400))),
        design=SMALL_MODEL_CONFIG,
    )
    accuracy_expr = "avg(int(int(score >= 0.5) = doc_id % 2))"
    assert result_df.selectExpr(accuracy_expr).first()[0] > 0.95
    assert (
        captured_args[0].count() == 400
        and captured_args[0].selectExpr(accuracy_expr).first()[0] < 0.65
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_flags_nothing_when_a_class_is_missing(spark, labels):
    result = flag_toxic(
        make_documents_df(spark, enumerate(["a", "b", None])),
        make_labels_df(spark, labels),
        design=SMALL_MODEL_CONFIG,
    ).collect()
    assert [row.score for row in result] == pytest.approx(
        [0.5 / (len(labels) + 1.5)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert flag_toxic(
        make_documents_df(spark, []),
        make_labels_df(spark, [(0, 1)]),
        design=SMALL_MODEL_CONFIG,
    ).isEmpty()
