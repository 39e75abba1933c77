"""Tests that group files are independent of batch and block size and are never listed on the driver."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pytest

from gapledger.plans.reconciliation.jobs import group_handover_files
from gapledger.publishing import handover_files
from gapledger.publishing.handover import compute_control_totals, write_group_files
from gapledger.spec import DAY
from gapledger.storage.location import Location
from gapledger.storage.runs import finished_runs
from tests.support.tables import (
    assert_same_rows,
    make_feed_rows,
    collect_rows,
    write_tables,
)


def _read_csv_files(folder: Location) -> dict[str, list[list[str]]]:
    return {
        file.parent.name: list(
            csv.reader(file.read_bytes().decode().splitlines(keepends=True))
        )
        for file in Path(folder.path).glob("*/*/*.csv")
    }


def test_direct_task_io_matches_spark_csv_io(spark, tmp_path, folder, monkeypatch):
    session = spark.newSession()
    creative_ids = ["007", 'a"b', "two\nlines", "é\\"]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    buyer_rows = [
        (f"2026-1-{day}", creative_id, -1.5, day, 0, 0, 0)
        for end_day, creative_id in enumerate(creative_ids, 2)
        for day in range(1, end_day)
    ]
    source = write_tables(
        tmp_path / "input",
        id_mapping=enumerate(creative_ids),
        buyer_feed=make_feed_rows(*buyer_rows),
    )
    totals_df = group_handover_files(session, source, folder.path)
    assert not [file for file in totals_df.inputFiles() if file.endswith(".csv")]

    [run] = finished_runs(session, folder.path)
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    write_group_files(run.read("report"), (), folder / "remote")
    assert len(_read_csv_files(folder / "remote")) == 4 and _read_csv_files(
        run.folder / "handover"
    ) == _read_csv_files(folder / "remote")
    assert_same_rows(
        collect_rows(totals_df), collect_rows(compute_control_totals(folder / "remote"))
    )


def test_file_is_aggregated_in_blocks_aligned_to_record_boundaries(
    tmp_path, monkeypatch
):
    def compute_block_totals(content: bytes) -> list[tuple]:
        (tmp_path / "a.csv").write_bytes(content)
        files = [pa.record_batch({"name": ["a"], "path": ["a.csv"]})]
        batches = handover_files.tallies(
            str(tmp_path),
            [DAY, "creative_ids", "buyer_clicks"],
            ["buyer_clicks"],
            files,
        )
        rows = pa.Table.from_batches(batches).to_pylist()
        return [
            (row["top"]["creative_ids"], row["n_buyer_clicks"], row["sum_buyer_clicks"])
            for row in rows
        ]

    monkeypatch.setattr(handover_files, "_BLOCK_BYTES", 4)
    content = b'date,Buyer Creative ID,Buyer Clicks\n2026-01-01,"a\n""b",-2\nGrand Total,c,-2\n'
    assert compute_block_totals(content) == [('a\n"b', 1, 2), ("c", 0, 0)]
    # Deliberately corrupt the file by dropping its first or last byte.
    for corrupted in (content[1:], content[:-1]):
        with pytest.raises(ValueError):
            compute_block_totals(corrupted)
