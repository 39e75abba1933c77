"""Score texts for toxicity with a convolutional network, and tune a threshold for each language.

Scores depend only on the text. Thresholds are set per language because model confidence varies between
languages. The model is also much more confident on its training data than on unseen texts, so threshold
tuning uses out-of-fold scores for the training examples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gapledger.llm.conv_net import ConvNet, ConvNetConfig, HashedTexts
from gapledger.llm.texts import map_batches, sanitised_text
from gapledger.operators.frames import union_by_name
from gapledger.operators.skew import salted_join, lookup_join
from gapledger.storage.workspace import stored

_FOLDS = 3
_SCORE_STEPS = 200
_OUT_OF_FOLD_SCHEMA = "text_hash long, unseen double"


@dataclass(frozen=True)
class SamplingConfig:
    """Per-class row and byte limits for the training sample.

    Texts are sampled by a hash of their ID, deduplicated and never truncated.
    """

    rows_per_class: int = 6000
    bytes_per_class: int = 24 << 20


@dataclass(frozen=True)
class _TrainingSet:
    """Sampled rows of `text_hash`, `text` and `toxic`, with the class counts before sampling."""

    rows: list[Row]
    n_clean: int
    n_toxic: int

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, sampling: SamplingConfig
    ) -> _TrainingSet:
        labels = stored(
            _deduplicate_labels(labels).join(
                docs.select("doc_id").distinct(), "doc_id", "left_semi"
            )
        )
        class_filters = ("NOT toxic", "toxic")
        sort_key = F.xxhash64("doc_id")
        sampled_labels = union_by_name(
            labels.where(condition).orderBy(sort_key).limit(sampling.rows_per_class)
            for condition in class_filters
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = stored(
            texts.select(
                _text_hash(), sanitised_text().alias("text"), "toxic"
            ).distinct()
        )
        rows = [
            row
            for condition in class_filters
            for row in _fetch(texts.where(condition), sampling)
        ]
        return cls(
            rows,
            *labels.selectExpr(
                *(f"count_if({condition})" for condition in class_filters)
            ).first(),
        )

    def fit(self, design: ConvNetConfig) -> ConvNet:
        labels = np.array([row["toxic"] for row in self.rows], int)
        if 0 < labels.sum() < len(labels):
            model = ConvNet.train(
                HashedTexts.of((row["text"] for row in self.rows), design.n_buckets),
                labels,
                design,
            )
            model.offset += math.log(
                self.n_toxic / self.n_clean * (1 - labels).sum() / labels.sum()
            )
        else:
            model = ConvNet(design)
            model.output[:], model.offset[:] = 0, math.log(
                (self.n_toxic + 0.5) / (self.n_clean + 1)
            )
        return model

    def unseen_scores(self, design: ConvNetConfig) -> dict[int, float]:
        """Return the out-of-fold score of each text, keyed by `text_hash`."""
        scores = {}
        for fold in range(_FOLDS):
            held_out = {
                row["text_hash"]: row["text"]
                for row in self.rows
                if row["text_hash"] % _FOLDS == fold
            }
            training_set = replace(
                self,
                rows=[row for row in self.rows if row["text_hash"] not in held_out],
            )
            scores.update(
                zip(
                    held_out,
                    training_set.fit(design).scores(held_out.values()).tolist(),
                )
            )
        return scores


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    design: ConvNetConfig = ConvNetConfig(),
) -> ConvNet:
    """Train a classifier on the documents whose `toxic` value in `labels` is 1 or 0.

    Labels with a null ID, a null value or no matching document are ignored; duplicates resolve to the maximum.
    The output bias is corrected from the sample's class prior to that of all labels. With fewer than two
    classes, training is skipped and every text scores the smoothed toxic rate (1/3 if there are no labels).
    """
    return _TrainingSet.draw(docs, labels, sampling).fit(design)


def score_texts(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return `doc_id`, `lang`, `text_hash` and a `score` between 0 and 1 for each row.

    Null text is treated as empty and gets the baseline score for a text with no informative words. Texts are
    never truncated. Rows are scored independently, including duplicates and rows with null IDs. Empty input
    returns no rows, and other columns are ignored. The model is serialised with the tasks; its
    `ConvNetConfig` determines its size.
    """
    passthrough_cols = ["doc_id", "lang", _text_hash()]
    return map_batches(
        docs,
        sanitised_text(),
        lambda texts: [model.scores(texts.to_pylist())],
        "score double",
        passthrough_cols,
    )


def language_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the `threshold` that maximises F1 for each `lang` with at least `min_examples` rows per class.

    F1 is computed from a score histogram of all labelled rows. Ties go to the threshold closest to 0.5.
    A null `lang` is treated as a separate language.
    """
    labelled = salted_join(scores, _deduplicate_labels(labels), ["doc_id"])
    bins = labelled.groupBy(
        "lang", F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    ).agg(
        F.expr("count_if(toxic) AS n_toxic"), F.expr("count_if(NOT toxic) AS n_clean")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    true_positives = F.sum("n_toxic").over(desc_window)
    false_positives = F.sum("n_clean").over(desc_window)
    total_toxic = F.sum("n_toxic").over(lang_window)
    total_clean = F.sum("n_clean").over(lang_window)
    # All thresholds between this bin and the next lower non-empty bin flag the same rows.
    threshold_step = F.least(
        "step",
        F.greatest(F.lead("step").over(desc_window) + 1, F.lit(_SCORE_STEPS // 2)),
    )
    candidates = bins.select(
        "lang",
        (threshold_step / _SCORE_STEPS).alias("threshold"),
        (2 * true_positives / (true_positives + false_positives + total_toxic)).alias(
            "f1"
        ),
        F.least(total_toxic, total_clean).alias("n_examples"),
    )
    best_threshold = F.expr(
        "min_by(threshold, struct(-f1, abs(threshold - 0.5), threshold)) AS threshold"
    )
    return (
        candidates.where(F.col("n_examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold)
    )


def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    design: ConvNetConfig = ConvNetConfig(),
) -> DataFrame:
    """Train a classifier, score each row, and add its language's `threshold` (default 0.5) and `flagged`."""
    training_set = _TrainingSet.draw(docs, labels, sampling)
    out_of_fold_scores = docs.sparkSession.createDataFrame(
        list(training_set.unseen_scores(design).items()), _OUT_OF_FOLD_SCHEMA
    )
    scores = stored(score_texts(docs, training_set.fit(design)))
    validation_scores = scores.join(
        F.broadcast(out_of_fold_scores), "text_hash", "left"
    ).withColumn("score", F.coalesce("unseen", "score"))
    join_key = F.expr("coalesce(concat('=', lang), '') AS language")
    thresholds = stored(
        language_thresholds(validation_scores, labels).select(join_key, "threshold")
    )
    return (
        lookup_join(scores.select("*", join_key), thresholds, ["language"])
        .selectExpr("doc_id", "lang", "score", "coalesce(threshold, 0.5) AS threshold")
        .withColumn("flagged", F.expr("score >= threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) > 0 AS toxic"))


def _text_hash() -> Column:
    return F.xxhash64(sanitised_text()).alias("text_hash")


def _fetch(texts: DataFrame, sampling: SamplingConfig) -> list[Row]:
    """Collect rows in `text_hash` order up to the sampling limits. Sizes are read first to bound driver memory."""
    texts = texts.where(F.octet_length("text") <= sampling.bytes_per_class)
    sizes = (
        texts.select("text_hash", F.octet_length("text"))
        .orderBy("text_hash")
        .take(sampling.rows_per_class)
    )
    cumulative_bytes = accumulate(size for _, size in sizes)
    max_hash = max(
        (
            key
            for (key, _), total in zip(sizes, cumulative_bytes)
            if total <= sampling.bytes_per_class
        ),
        default=None,
    )
    return sorted(texts.where(F.col("text_hash") <= F.lit(max_hash)).collect())
