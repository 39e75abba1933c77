"""Tests for exact deduplication backed by the streaming state store."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapledger.llm.exact_dedup import (
    DigestRegistry,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gapledger.storage.location import Location
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_prose,
    with_edge_case_rows,
)

LONG_TEXT = generate_prose(1, 100_000)
ROWS = with_edge_case_rows(
    [
        "Hello",
        "hELLO",
        "hello ",
        "École",
        "éCOLE",
        "école",
        "\u212a",
        "k",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
)


def assert_deduplicated(result_df, rows) -> None:
    actual, groups = result_df.collect(), {}
    for doc_id, text in rows:
        groups.setdefault(
            hashlib.sha256(lower_ascii(text).encode()).hexdigest(), []
        ).append(doc_id)
    keep_ids = {
        digest: max(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for digest, ids in groups.items()
    }
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert sort_rows(
        (r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in actual
    ) == sort_rows(expected)
    assert sort_rows(
        (row.text_sha256, row.doc_id) for row in actual if row.kept
    ) == sort_rows(keep_ids.items())


def write_parquet(path, rows) -> None:
    path.parent.mkdir(exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def test_duplicate_groups_match_reference(spread_spark, tmp_path):
    rows = (
        ROWS
        + [(100 + i, "Hot text") for i in range(500)]
        + [(None, "unnamed"), (1, "shared ID")]
    )
    make_documents_df(spread_spark, rows).write.parquet(
        table_path := str(tmp_path / "the docs")
    )
    assert_deduplicated(find_exact_duplicates(spread_spark, table_path), rows)
    assert "RocksDB" not in spread_spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, folder):
    rows = [(i, f"{'text' if i % 3 else 'TEXT'} {i % 700}") for i in range(999)]
    write_parquet(tmp_path / "docs.parquet", rows)
    registry = DigestRegistry(
        Location(spark, str(tmp_path / "docs.parquet")), folder, key_bytes=1
    )
    registry.update()
    assert_deduplicated(registry.verdicts(), rows)


def test_state_persists_across_runs_and_ingests_only_new_files(spark, tmp_path, folder):
    table_path = tmp_path / "docs"
    first_batch = [(1, "a"), (2, "A"), (9, "b")]
    second_batch = [(3, "a"), (4, "B"), (5, "c")]
    write_parquet(table_path / "first.parquet", first_batch)
    assert_deduplicated(
        find_exact_duplicates(spark, str(table_path), folder.path), first_batch
    )
    write_parquet(table_path / "second.parquet", second_batch)
    os.utime(table_path / "second.parquet", (10**9, 10**9))
    for _ in range(2):
        assert_deduplicated(
            find_exact_duplicates(spark, str(table_path), folder.path),
            first_batch + second_batch,
        )
    assert (folder / "state" / "commits").names() == ["0", "1"]
    assert (folder / "state").matching("state/0/*/SSTs/*.sst")


def test_incremental_run_reads_only_files_matched_by_new_rows(spark, tmp_path, folder):
    table_path = tmp_path / "the docs"
    matched_rows = [(1, "a"), (7, "A")]
    other_rows = [(2, "a"), (3, "b"), (4, "B")]
    new_rows = [(5, "a")]
    write_parquet(table_path / "hit.parquet", matched_rows)
    write_parquet(table_path / "other.parquet", other_rows)
    find_exact_duplicates(spark, str(table_path), folder.path)
    # Corrupt the file so that any attempt to reread it fails.
    (table_path / "other.parquet").write_bytes(b"not a Parquet file")
    assert_deduplicated(
        find_exact_duplicates(spark, str(table_path), folder.path),
        matched_rows + other_rows,
    )
    write_parquet(table_path / "recent.parquet", new_rows)
    assert_deduplicated(
        find_exact_duplicates(spark, str(table_path), folder.path),
        matched_rows + other_rows + new_rows,
    )
    assert (folder / "comparisons").names() == ["1", "2"]


def test_hash_collisions_are_detected_and_persisted_across_runs(
    spread_spark, tmp_path, folder
):
    rows = [
        (i * 37 % 401, f"{'text' if i % 3 else 'TEXT'} {i % 280}") for i in range(400)
    ]
    registry = DigestRegistry(
        Location(spread_spark, str(tmp_path / "docs")), folder, key_bytes=1
    )
    for end in (200, 400):
        write_parquet(tmp_path / "docs" / f"{end}.parquet", rows[end - 200 : end])
        registry.update()
        assert_deduplicated(registry.verdicts(), rows[:end])


def test_stale_row_locator_raises(spark, tmp_path, folder):
    write_parquet(tmp_path / "docs.parquet", [(1, "a"), (2, "a")])
    registry = DigestRegistry(Location(spark, str(tmp_path / "docs.parquet")), folder)
    registry.update()
    write_parquet(tmp_path / "docs.parquet", [(1, "a")])
    with pytest.raises(FileNotFoundError, match="no longer"):
        registry.verdicts()


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and set(rows) <= set(
        docs_df.collect()
    )
    assert Counter(lower_ascii(row.text) for row in rows) == Counter(
        {lower_ascii(text) for _, text in ROWS}
    )
    assert [row.doc_id for row in rows if lower_ascii(row.text) == "hello"] == [1]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
