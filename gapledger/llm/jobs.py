"""Jobs that run each corpus operator on a directory of Parquet tables.

Jobs read `documents`, or `labels` and `pages` where noted. They return flat tables with one row per document
or page, for auditing and for joining by ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapledger.llm import quality, spans
from gapledger.llm.exact_dedup import find_exact_duplicates
from gapledger.llm.license_templates import TEMPLATES, read_templates
from gapledger.llm.licenses import LicenseScanner, scan_licenses
from gapledger.llm.mixing import plan_mix
from gapledger.llm.pii import find_pii
from gapledger.llm.production import (
    SIMHASH_CONFIG,
    MIX_CONFIG,
    URL_RULES,
    load_codec,
    read_table,
    table_path,
)
from gapledger.llm.public_suffixes import read_suffixes
from gapledger.llm.secret_scan import BASE_RULES, find_secrets
from gapledger.llm.simhash import find_near_duplicates
from gapledger.llm.toxicity import flag_toxic
from gapledger.llm.url_filter import (
    ReputationConfig,
    label_pages_by_content,
    filter_urls,
)
from gapledger.storage.workspace import written


def quality_ledger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failure bitmask, and return them with the current policy applied.

    `base_failed` flags documents that even the base policy rejects as too short or too repetitive.
    """
    results = quality.apply_policy(
        written(quality.evaluate_rules(read_table(spark, source, "documents")), output)
    )
    return results.withColumn("base_failed", ~quality.BASE_POLICY.keeps()).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failure_bits", "policy_version"),
    )


def quality_ablations(spark: SparkSession, source: str) -> DataFrame:
    """Count the documents that fail each quality rule, and the documents and words rejected by that rule alone.

    Review the rejections of a rule with many exclusive failures; a rule with none can be removed.
    """
    return quality.compute_rule_ablations(quality_ledger(spark, source))


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the tokens and decoded text.

    Two runs or encoders agree on a document if and only if these values match.
    """
    return (
        load_codec(tokenizer)
        .encode_with_digests(read_table(spark, source, "documents"))
        .drop("tokens")
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""
    detections = find_pii(read_table(spark, source, "documents"))
    return _build_span_report(
        detections,
        F.filter("spans", lambda span: span["certain"]),
        ("email", "ip", "card", "phone"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity. 20% of IDs are `held_out` of all training, for evaluation.

    `predicted` thresholds the score at 0.5, while `flagged` uses the `threshold` for the document's language.
    """
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    scores = flag_toxic(
        read_table(spark, source, "documents"),
        read_table(spark, source, "labels").where(~held_out),
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def license_notices(
    spark: SparkSession, source: str, *, templates: str | None = None
) -> DataFrame:
    """Return the licences detected in each document, their spans and their differences from the templates.

    `templates` is a directory of additional notices or full licence texts, each in an `<identifier>.txt` file.
    """
    scanner = LicenseScanner(
        TEMPLATES + (read_templates(templates) if templates else ())
    )
    return scan_licenses(read_table(spark, source, "documents"), scanner).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(array_sort(array_distinct(notices.license)), ',') AS licenses",
        "array_join(transform(notices, n -> concat_ws(':', n.license, n.start, n.end)), ',') AS spans",
        "array_max(notices.bytes_saved) AS bytes_saved",
        "array_min(notices.similarity) AS similarity",
        "array_join(flatten(notices.differences), ' ') AS differences",
    )


def exact_copies(
    spark: SparkSession, source: str, *, state: str | None = None
) -> DataFrame:
    """Map each document to the canonical row of its exact-duplicate group: the one with the largest ID.

    With a `state` directory, later runs hash only newly added files.
    """
    results = find_exact_duplicates(spark, table_path(source, "documents"), state)
    return results.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of those matched by the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    detections = find_secrets(read_table(spark, source, "documents"))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_CONFIG`."""
    return plan_mix(read_table(spark, source, "documents"), MIX_CONFIG).drop("ticket")


def url_verdicts(
    spark: SparkSession, source: str, *, suffix_list: str | None = None
) -> DataFrame:
    """Allow or block each URL in `pages` using `URL_RULES`, falling back to host reputation.

    `suffix_list` is the path to a copy of the Public Suffix List, which replaces the small built-in list.
    """
    reputation_config = (
        ReputationConfig(suffixes=read_suffixes(suffix_list))
        if suffix_list
        else ReputationConfig()
    )
    pages = read_table(spark, source, "pages")
    return filter_urls(
        pages, label_pages_by_content(pages), URL_RULES, reputation_config
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate cluster."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), SIMHASH_CONFIG
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
        "kept",
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return detections.select(
        "doc_id",
        *(spans.count_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
