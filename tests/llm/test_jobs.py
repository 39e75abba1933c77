"""End-to-end tests for the jobs and the corpus pipeline."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gapledger.cli import main
from gapledger.definitions import read_definition_sql
from gapledger.llm import jobs
from gapledger.llm.production import TOKENIZER, read_table
from tests.llm import by_hand
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_prose,
    with_edge_case_rows,
)


def column(source_dir: str, table_name: str, column_name: str) -> dict:
    return dict(
        zip(
            *pq.read_table(
                f"{source_dir}/{table_name}.parquet", columns=["doc_id", column_name]
            )
            .to_pydict()
            .values()
        )
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(campaign) -> dict[int, str]:
    return column(campaign, "documents", "text")


def test_quality_decisions_match_labels(spark, campaign, texts):
    rows = jobs.quality_ledger(spark, campaign).collect()
    labels = column(campaign, "labels", "quality")
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: by_hand.compute_quality_metrics(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        > 0.98
    )


def test_ablations_run_from_cli(spark, campaign, folder):
    main(["quality_ablations", campaign, folder.path], [jobs])
    bitmask_counts = Counter(
        row.failure_bits for row in jobs.quality_ledger(spark, campaign).collect()
    )
    rules = spark.read.parquet(folder.path).collect()
    assert rules and all(
        rule.n_docs_changed == bitmask_counts[rule.bit] for rule in rules
    )


def test_token_digests_match_reference_tokenizer(spark, campaign, texts):
    reference = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4").tobytes()),
                sha256(decoded.encode()),
            )
        )
    assert sort_rows(jobs.bpe_round_trip(spark, campaign).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("job", "plain", "kinds"),
    [
        (
            jobs.personal_data,
            by_hand.certain_personal_data,
            ["email", "ip", "card", "phone"],
        ),
        (jobs.secret_spans, by_hand.base_secrets, ["assign", "access", "hex"]),
    ],
)
def test_span_reports_match_reference_scan(spark, campaign, texts, job, plain, kinds):
    rows = job(spark, campaign).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = [":".join(map(str, span)) for span in plain(texts[row.doc_id])]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span.startswith(kind) for span in spans) for kind in kinds
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark, campaign):
    rows = jobs.toxicity_scores(spark, campaign).collect()
    labels = column(campaign, "labels", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(flip_held_out: bool) -> list:
        source_dir = tmp_path / str(flip_held_out)
        docs_df = make_documents_df(
            spark,
            (
                (doc_id, generate_prose(doc_id, 20) + " nitwit" * (doc_id % 2), "en")
                for doc_id in range(100)
            ),
        )
        docs_df.write.parquet(str(source_dir / "documents.parquet"))
        label_expr = f"int((doc_id % 2 = 1) <> ({flip_held_out} AND crc32(string(doc_id)) % 5 = 0)) AS toxic"
        docs_df.selectExpr("doc_id", label_expr).write.parquet(
            str(source_dir / "labels.parquet")
        )
        return sorted(jobs.toxicity_scores(spark, str(source_dir)).collect())

    assert compute_scores(False) == compute_scores(True)


def test_detects_declared_licenses(spark, campaign, texts):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
    }
    phrases |= {
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = {
        doc_id: ",".join(sorted(name for name in phrases if phrases[name] in text))
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in jobs.license_notices(spark, campaign).collect()
    } == expected


def test_exact_duplicates_match_sql_definition(spark, campaign):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{campaign}/documents.parquet"))
    expected = connection.sql(read_definition_sql("exact_copies")).fetchall()
    assert sort_rows(jobs.exact_copies(spark, campaign).collect()) == sort_rows(
        expected
    )


def test_near_duplicates_match_all_pairs_comparison(spark, campaign, texts):
    fingerprints = {
        doc_id: by_hand.compute_simhash(text) for doc_id, text in texts.items()
    }
    expected = []
    for cluster in by_hand.groups(fingerprints.values(), 4):
        member_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in cluster
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert sort_rows(
        row[:3] for row in jobs.near_copies(spark, campaign).collect()
    ) == sort_rows(expected)


def test_source_mix_meets_targets(spark, campaign):
    by_source = jobs.source_mix(spark, campaign).toPandas().groupby("source")
    assert by_source.target.first().to_dict() == pytest.approx(
        by_hand.compute_mixing_targets(by_source["size"].sum().to_dict())
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_every_page_is_allowed_or_blocked(spark, campaign):
    rows = jobs.url_verdicts(spark, campaign).collect()
    assert len(rows) == pq.read_metadata(f"{campaign}/pages.parquet").num_rows
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_pipeline_applies_each_stage(spark, campaign, texts, folder, monkeypatch):
    tokens_df = corpus_pipeline.run(spark, campaign, folder.path)
    *stage_dfs, _ = [
        spark.read.parquet((folder / name).path) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == read_table(spark, campaign, "documents").dtypes for df in stage_dfs
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in df.select("doc_id").collect()] for df in stage_dfs
    )
    assert sorted(filtered_ids) == sorted(
        row.doc_id
        for row in jobs.quality_ledger(spark, campaign).where("kept").collect()
    )
    assert sorted(exact_dedup_ids) == sorted(
        {lower_ascii(texts[doc_id]): doc_id for doc_id in sorted(filtered_ids)}.values()
    )
    min_id_by_hash = {
        by_hand.compute_simhash(texts[doc_id]): doc_id
        for doc_id in sorted(exact_dedup_ids, reverse=True)
    }
    assert sorted(near_dedup_ids) == sorted(
        min(map(min_id_by_hash.get, cluster))
        for cluster in by_hand.groups(min_id_by_hash, 4)
    )
    assert set(mixed_ids) < set(near_dedup_ids) and max(
        Counter(mixed_ids).values()
    ) in (2, 3)
    assert Counter(row.doc_id for row in tokens_df.collect()) == Counter(mixed_ids)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, campaign, folder.path).count() == len(mixed_ids)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            with_edge_case_rows([generate_prose(1, 50), generate_prose(2, 50_000)]),
            [0, 1],
        ),
    ],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, expected):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        sorted(
            row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == expected
    )
