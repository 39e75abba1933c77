"""Detect PII with weak supervision, without labelled examples.

Regex patterns extract candidates in a single pass over the texts. Regex, gazetteer and context labelers vote
on each candidate. Expectation-maximisation over the votes of the whole corpus estimates each labeler's accuracy
per PII kind. The resulting soft labels train a span classifier that also uses shape and context-word features,
so it can score candidates on which every labeler abstains.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.llm.pii_candidates import CANDIDATES_SCHEMA, KINDS, propose
from gapledger.llm.pii_labelers import LABELERS
from gapledger.llm.texts import map_batches, sanitised_text
from gapledger.llm.weak_supervision import LabelModel, fit_logistic
from gapledger.storage.workspace import stored

# Each kind has its own feature block: one-hot encoded votes followed by hashed features.
_VOTE_FEATURES = 3 * len(LABELERS)
_FEATURES_PER_KIND = 512


@dataclass(frozen=True)
class SpanClassifier:
    """A label model for each observed PII kind, and logistic regression weights trained on their soft labels."""

    label_models: Mapping[str, LabelModel]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, examples_per_kind: int = 10_000
    ) -> SpanClassifier:
        """Fit the classifier on the output of `label_candidates`.

        The label models use all candidates, aggregated into counts of at most `3 ** 6` vote patterns per kind.
        The weights are fitted on a hash-based sample of about `examples_per_kind` labelled candidates per kind,
        capped at `2 * examples_per_kind * len(KINDS)` rows in total.
        """
        candidates = labeled_docs.select("doc_id", F.inline("candidates")).where(
            "exists(votes, vote -> vote <> 0)"
        )
        prior_accuracies = np.array(
            [labeler.presumed_accuracy for labeler in LABELERS.values()]
        )
        vote_patterns = sorted(candidates.groupBy("kind", "votes").count().collect())
        models, sample_rate = {}, F.lit(0.0)
        for kind in {row["kind"] for row in vote_patterns}:
            votes, counts = map(
                np.array,
                zip(*(row[1:] for row in vote_patterns if row["kind"] == kind)),
            )
            models[kind] = LabelModel.fit(votes, counts, prior_accuracies)
            sample_rate = F.when(
                F.col("kind") == kind, examples_per_kind / int(counts.sum())
            ).otherwise(sample_rate)
        weights = np.zeros(len(KINDS) * _FEATURES_PER_KIND)
        draw = (
            F.shiftrightunsigned(F.xxhash64("doc_id", "start", "features"), 11)
            / 2.0**53
            / sample_rate
        ).alias("draw")
        sample = candidates.select("kind", "votes", "features", draw).where("draw < 1")
        if (
            sample := sample.orderBy("draw")
            .limit(2 * examples_per_kind * len(KINDS))
            .collect()
        ):
            soft_labels = np.array(
                [
                    models[row["kind"]].posterior(np.array(row["votes"]))
                    for row in sample
                ]
            )
            weights = fit_logistic(
                np.array([row["features"] for row in sample]), soft_labels, len(weights)
            )
        return cls(models, weights)

    def spans(self, labeled_docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's `doc_id` and `spans`: candidates that are `certain` or have `chance` above `threshold`."""
        weights = F.split(
            F.lit(",".join(f"{weight:.5g}" for weight in self.weights)), ","
        ).cast("array<double>")

        def score_candidate(candidate: Column) -> Column:
            log_odds = F.aggregate(
                candidate["features"],
                F.lit(0.0),
                lambda acc, feature: acc + weights[feature],
            )
            return candidate.dropFields("votes", "features").withField(
                "chance", 1 / (1 + F.exp(-log_odds))
            )

        spans = F.filter(
            F.transform("candidates", score_candidate),
            lambda span: span["certain"] | (span["chance"] > threshold),
        )
        return labeled_docs.select("doc_id", spans.alias("spans"))


def find_pii(
    docs: DataFrame, threshold: float = 0.5, examples_per_kind: int = 10_000
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with spans sorted by kind and then start offset.

    E-mail addresses, IPv4 addresses, card numbers and international phone numbers in standard formats are
    `certain` and always reported. The classifier adds other formats and kinds. Null or empty text has no
    spans, and text is not truncated. Duplicates and rows without an ID are scored and counted like any other
    row. Empty input produces empty output, and other columns are not read.
    """
    labeled_docs = stored(label_candidates(docs))
    return SpanClassifier.fit(labeled_docs, examples_per_kind).spans(
        labeled_docs, threshold
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's `candidates` with `votes` and `features`. The output has no text, so it is safe to store."""

    def with_votes(candidate: Column) -> Column:
        return candidate.withField(
            "votes",
            F.array(*(labeler.vote(candidate) for labeler in LABELERS.values())),
        )

    def featurize(candidate: Column) -> Column:
        retained_fields = (
            candidate[name].alias(name)
            for name in ("kind", "start", "end", "certain", "votes")
        )
        return F.struct(
            *retained_fields, _extract_features(candidate).alias("features")
        )

    candidates_df = map_batches(docs, sanitised_text(), propose, CANDIDATES_SCHEMA)
    return candidates_df.withColumn(
        "candidates", F.transform(F.transform("candidates", with_votes), featurize)
    )


def _extract_features(candidate: Column) -> Column:
    block_offset = (
        F.array_position(F.lit(list(KINDS)), candidate["kind"]) - 1
    ) * _FEATURES_PER_KIND
    shape = F.regexp_replace(
        F.regexp_replace(candidate["surface"], r"\p{L}+", "a"), "[0-9]", "0"
    )
    previous_word = F.regexp_extract(
        F.lower(candidate["before"]), r"(\p{L}+)\P{L}*$", 1
    )
    next_word = F.regexp_extract(F.lower(candidate["after"]), r"\p{L}+", 0)
    hashed_features = (
        _VOTE_FEATURES
        + F.pmod(
            F.xxhash64(F.lit(namespace), value),
            F.lit(_FEATURES_PER_KIND - _VOTE_FEATURES),
        )
        for namespace, value in enumerate([shape, previous_word, next_word])
    )
    vote_features = (
        3 * index + 1 + candidate["votes"][index] for index in range(len(LABELERS))
    )
    return F.array(
        *(
            (block_offset + feature).cast("int")
            for feature in (*vote_features, *hashed_features)
        )
    )
