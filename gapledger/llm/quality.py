"""Quality filtering: compute each text's metrics once and record one failure bit per rule in a ledger.

Scanning the texts is the only expensive step. A policy is a bitmask over the stored bits, so new policy
versions and per-rule ablations can be evaluated from the ledger alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.llm.texts import as_bytes, map_batches, sanitised_text

REPEAT_WINDOW_WORDS = 5

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = _UPPER.lower()
_DIGITS = b"0123456789"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class QualityMetrics(NamedTuple):
    """Per-document metrics used by the quality rules.

    Attributes:
        word_chars: Number of code points in words.
        n_symbols: Number of characters in `#*$%&|<>`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by a repeated 5-gram, including its first occurrence.
        n_lines: Number of non-blank lines.
        n_upper, n_lower, n_digits: Number of characters in A-Z, a-z and 0-9, respectively.
        n_garbled: Number of Unicode replacement characters, which indicate decoding errors.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_upper: int
    n_lower: int
    n_digits: int
    n_garbled: int


# Failure condition for each rule. A rule's index is its bit position in stored ledgers, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 30 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "n_upper > 2 * n_lower AND n_upper > n_words",
    "mostly_digits": "100 * n_digits > 60 * word_chars",
    "garbled": "100 * n_garbled > word_chars",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(2, tuple(RULES))


def evaluate_rules(
    docs: DataFrame, passthrough_cols: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `passthrough_cols`, `QualityMetrics` and `failure_bits`.

    Store the result to apply other policies later. Null text is treated as empty: all metrics are 0 and only
    `too_few_words` fails. Text is not truncated. Rows are evaluated independently, including duplicates and
    rows without an ID. Empty input produces empty output, and other columns are not read.
    """
    schema = ", ".join(f"{name} long" for name in QualityMetrics._fields)
    bits_expr = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return map_batches(
        docs, sanitised_text(), _measure_batch, schema, passthrough_cols
    ).withColumn("failure_bits", F.expr(bits_expr))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the corresponding `policy_version` to the ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def drop_low_quality(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Filter to the rows that pass the policy, preserving all columns. Requires no shuffle."""
    return (
        evaluate_rules(docs, [F.struct("*").alias("row")])
        .where(policy.keeps())
        .select("row.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule with its failure count and the impact of toggling it in the policy.

    `n_docs_changed` and `n_words_changed` cover the documents that fail this rule and no other rule in the
    policy. `implied_bits` is the bitmask of other rules failed by every document that fails this one, or null
    if none fails it. An empty ledger produces empty output.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.expr("count(*) AS n_docs"), F.expr("sum(n_words) AS n_words")
    )
    stack_args = ", ".join(f"'{name}', {bit}L" for name, bit in RULE_BITS.items())
    fails_rule = "failure_bits & bit <> 0"
    is_sole_failure = f"failure_bits & ({policy.mask}L | bit) = bit"
    return (
        bitmask_counts.selectExpr(
            "*", f"stack({len(RULE_BITS)}, {stack_args}) AS (rule, bit)"
        )
        .groupBy("rule", "bit", F.expr(f"{policy.mask}L & bit <> 0 AS in_policy"))
        .agg(
            F.expr(f"sum(if({fails_rule}, n_docs, 0)) AS n_failed"),
            F.expr(f"sum(if({is_sole_failure}, n_docs, 0)) AS n_docs_changed"),
            F.expr(f"sum(if({is_sole_failure}, n_words, 0)) AS n_words_changed"),
            F.expr(
                f"bit_and(failure_bits ^ bit) FILTER (WHERE {fails_rule}) AS implied_bits"
            ),
        )
    )


def _measure_batch(texts: pa.Array) -> list[tuple[int, ...]]:
    doc_indices, word_ids = _encode_words(texts)
    counts = (
        np.bincount(indices, minlength=len(texts)).tolist()
        for indices in (
            doc_indices,
            doc_indices[_repeated_word_mask(doc_indices, word_ids)],
        )
    )
    return list(zip(*map(_measure_text, as_bytes(texts), *counts)))


def _measure_text(text: bytes, n_words: int, n_repeat_words: int) -> QualityMetrics:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    lines = [line for line in text.split(b"\n") if line.strip()]
    return QualityMetrics(
        n_words=n_words,
        word_chars=len(text) - count_bytes(_WHITESPACE_AND_CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeat_words,
        n_lines=len(lines),
        n_upper=count_bytes(_UPPER),
        n_lower=count_bytes(_LOWER),
        n_digits=count_bytes(_DIGITS),
        n_garbled=text.count("\N{REPLACEMENT CHARACTER}".encode()),
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and dictionary-encoded ID of every word in the batch."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    doc_indices = pc.list_parent_indices(tokens).cast(pa.int32())
    word_ids = tokens.flatten().dictionary_encode().indices
    return doc_indices.filter(is_word).to_numpy(), word_ids.filter(is_word).to_numpy()


def _repeated_word_mask(doc_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same document.

    N-grams are grouped by prefix, one word at a time. Singleton groups are pruned, which removes most n-grams early.
    """
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW_WORDS] == doc_indices[REPEAT_WINDOW_WORDS - 1 :]
    )
    group_ids = doc_indices[starts].astype(np.int64)
    for offset in range(REPEAT_WINDOW_WORDS):
        group_ids, _ = pd.factorize(
            group_ids << 32 | word_ids[starts + offset], size_hint=1
        )
        is_repeated = (np.bincount(group_ids) > 1)[group_ids]
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[starts + offset] = True
    return covered
