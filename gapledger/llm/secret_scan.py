"""Scan texts for credentials with a trigram index, using only DataFrame operations.

Each rule's regex runs only on the candidate documents returned by the index, so additional rules add very
little cost. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.llm.sieve import split_by_bloom_filter
from gapledger.llm.texts import sanitised_text
from gapledger.llm.trigrams import TrigramQuery, build_index, search
from gapledger.operators.skew import HotKeys
from gapledger.storage.workspace import stored

_SPANS_SCHEMA = "array<struct<start: int, rule: int, kind: string, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of `pattern` as one kind of secret.

    `pattern` must not match the empty string. A match whose capture group `value_group` is shorter than
    `min_length` is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0


# Values assigned to credential-like keys, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("cloud_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"(?i)authorization:\x20*bearer\x20+[A-Za-z0-9+/_.=~-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with spans sorted by start offset and then rule order.

    Null or empty text has no spans, and text is not truncated. Rows are scanned independently, including
    duplicates and rows without an ID. Empty input produces empty output, and other columns are not read.
    """
    join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    texts = docs.select(
        "doc_id", sanitised_text().alias("text"), join_key.alias("slot")
    )
    queries = {
        rule_index: query
        for rule_index, rule in enumerate(rules)
        if (query := TrigramQuery.of(rule.pattern)).trigrams()
    }
    unindexed_rules = F.lit(
        [rule_index for rule_index in range(len(rules)) if rule_index not in queries]
    ).cast("array<int>")
    if not queries:
        return _apply_candidate_rules(texts, rules, unindexed_rules)
    index = build_index(
        texts, set().union(*(query.trigrams() for query in queries.values()))
    )
    candidates = stored(search(index, queries))
    candidate_texts, unmatched_texts = split_by_bloom_filter(
        texts, candidates.select("slot")
    )
    hot_keys = HotKeys.find(docs.selectExpr("bigint(doc_id) AS slot"), ["slot"])
    candidate_texts = hot_keys.join(candidate_texts, candidates, ["slot"], how="left")
    rule_indices = F.coalesce(F.concat("satisfied", unindexed_rules), unindexed_rules)
    return _apply_candidate_rules(candidate_texts, rules, rule_indices).unionByName(
        _apply_candidate_rules(unmatched_texts, rules, unindexed_rules)
    )


def _apply_candidate_rules(
    texts: DataFrame, rules: Sequence[SecretRule], rule_indices: Column
) -> DataFrame:
    """Apply the rules at `rule_indices` to each text. Rules are encoded as data to keep the query plan small."""
    rules_array = F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in asdict(rule).items())
            )
            for rule in rules
        )
    )
    spans_per_rule = F.transform(
        rule_indices,
        lambda rule_index: _match_spans(rules_array[rule_index], rule_index),
    )
    return texts.select(
        "doc_id", F.sort_array(F.flatten(spans_per_rule)).alias("spans")
    )


def _match_spans(rule: Column, rule_index: Column) -> Column:
    """Return the spans of the rule's matches in `text`. End offsets are prefix sums of the gap and match lengths."""

    def build_spans(lengths: Column) -> Column:
        gaps = F.slice(F.split("text", rule["pattern"]), 1, F.size(lengths))
        ends = _prefix_sums(
            F.zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length)
        )
        values = F.regexp_extract_all("text", rule["pattern"], rule["value_group"])
        matches = F.arrays_zip(lengths, ends, values).cast(
            "array<struct<length: int, end: int, value: string>>"
        )
        return F.transform(
            F.filter(
                matches, lambda match: F.length(match["value"]) >= rule["min_length"]
            ),
            lambda match: F.struct(
                match["end"] - match["length"], rule_index, rule["kind"], match["end"]
            ),
        ).cast(_SPANS_SCHEMA)

    lengths = F.transform(
        F.regexp_extract_all("text", rule["pattern"], 0), lambda match: F.length(match)
    )
    # Bind the lengths to a lambda variable to evaluate them once. Text with no match needs no further regex passes.
    return F.transform(
        F.array(lengths),
        lambda match_lengths: F.when(
            F.size(match_lengths) > 0, build_spans(match_lengths)
        ).otherwise(F.array().cast(_SPANS_SCHEMA)),
    )[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array one sum at a time would be quadratic."""

    def add_stride(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))"),
        numbers,
        add_stride,
    )
