"""Tests that incremental runs over growing input tables match a full recompute."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gapledger import InputError
from gapledger.sources.loads import filter_unprocessed_rows, build_key_bitmap
from gapledger.sources.tables import read_mapping
from gapledger.streaming.overdue import OverdueStream
from tests.support.jobs import JOBS
from tests.support.tables import (
    assert_matches_definition,
    make_feed_rows,
    collect_rows,
    write_tables,
)
from tests.support.workbooks import build_workbook

# The first run sees rows received by this cutoff partway through a month, except for some interleaved late arrivals.
_CUTOFF = datetime(2026, 2, 24)
_KEY_AND_TIME_COLUMNS = {
    "buyer_feed": ("row_ord", "received_at"),
    "server_feed": ("row_ord", "received_at"),
    "studio_feed": ("row_ord", "received_at"),
    "server_corrections": ("correction_id", "issued_at"),
    "mapping_edits": ("edit_id", "edited_at"),
}


def _list_versions(folder) -> list[Path]:
    return sorted(Path(folder.path).rglob("versions/*"))


@pytest.mark.parametrize("job", ["mapping_edits_merge", "stream_mapping_warnings"])
def test_appended_mapping_rows_are_ingested_without_reverting_edits(
    spark, tmp_path, folder, job
):
    mapping = [
        (1, "a", None, "v"),
        (2, "b", None, "v"),
        (3, "a", None, "w"),
        (4, "b", None, "w"),
    ]
    for n_rows in (2, 4):
        edits = [(1, 4, "delete", None, None, None, _CUTOFF)]
        source = write_tables(
            tmp_path / "input", id_mapping=mapping[:n_rows], mapping_edits=edits
        )
        assert_matches_definition(job, JOBS[job](spark, source, folder.path), source)


@pytest.mark.parametrize("job", ["stream_group_gaps", "stream_server_overdue"])
def test_stream_with_static_mapping_rejects_changed_mapping(
    spark, tmp_path, folder, job
):
    JOBS[job](
        spark,
        write_tables(tmp_path / "input", id_mapping=[(1, "a", None, "v")]),
        folder.path,
    )
    with pytest.raises(InputError, match="another mapping"):
        JOBS[job](
            spark,
            write_tables(tmp_path / "input", id_mapping=[(1, "a", None, "w")]),
            folder.path,
        )


def test_inbox_ingests_new_uploads_regardless_of_id_order(spark, tmp_path, folder):
    content = build_workbook(
        {"Mapping": [["Creative ID", "Studio ID", "Server ID"], ["c"]]}
    )
    files = [
        (5, "a.xlsx", _CUTOFF, content),
        (9, "b.xlsx", _CUTOFF, None),
        (-(2**63), "c.xlsx", _CUTOFF, content),
    ]
    for n_files in (1, 3, 3):
        source = write_tables(tmp_path / "input", workbook_files=files[:n_files])
        ledger = collect_rows(
            JOBS["stream_workbook_inbox"](spark, source, folder.path),
            "workbook_id",
            "accepted",
        )
        assert sorted(ledger) == sorted(
            (file[0], bool(file[3])) for file in files[:n_files]
        )
    assert (folder / "batches").names() == ["1", "2"]


def test_late_rows_for_closed_day_are_logged_and_update_overdue_results(
    spark, tmp_path, folder
):
    received_at = datetime(2026, 1, 2)
    day = date(2026, 1, 1)
    buyer_rows = [
        *make_feed_rows((day, "a", 5, 0, 0, 0, 0), received_at=received_at),
        (2, *[None] * 8, datetime(2026, 1, 9)),
    ]
    tables = {
        "id_mapping": [(1, "a", None, "v"), (2, "b", None, "w")],
        "buyer_feed": buyer_rows,
    }
    source = write_tables(tmp_path / "input", **tables)
    assert collect_rows(
        JOBS["stream_server_overdue"](spark, source, folder.path), "server_id"
    ) == [("v",)]

    buyer_rows.append((3, str(day), "b", "7", *[None] * 5, received_at))
    write_tables(
        tmp_path / "input",
        **tables,
        server_feed=make_feed_rows((day, "v", 4, 0, 0, 0), received_at=received_at),
    )
    assert collect_rows(
        JOBS["stream_server_overdue"](spark, source, folder.path), "server_id"
    ) == [("w",)]
    late_df = OverdueStream(folder, read_mapping(spark, source)).belated()
    assert sorted(collect_rows(late_df)) == [
        ("buyer", "b", day, 7),
        ("server", "v", day, 4),
    ]


def test_server_feed_without_row_ord_is_fully_reaggregated(spark, tmp_path, folder):
    source = Path(
        write_tables(
            tmp_path / "all",
            server_corrections=[(1, "2026-01-01", "v", "9", *[None] * 3, _CUTOFF)],
        )
    )
    shutil.copy(source / "server_corrections.parquet", tmp_path)
    for n_repeats, expected_total in ((1, 5), (2, 10)):
        csv_text = (
            "Date,Server ID,Impressions\n"
            + "2026-01-01,v,5\n2026-01-01,w,5\n" * n_repeats
        )
        (tmp_path / "server.csv").write_text(csv_text)
        daily_df = JOBS["server_corrections_upsert"](spark, str(tmp_path), folder.path)
        rows = collect_rows(
            daily_df, "server_id", "feed_impressions", "server_impressions"
        )
        assert sorted(rows) == [
            ("v", expected_total, 9),
            ("w", expected_total, expected_total),
        ]


def test_filter_unprocessed_rows_keeps_only_keys_absent_from_all_bitmaps(spread_spark):
    df = spread_spark.range(-200, 200)
    processed_bitmaps = build_key_bitmap(
        df.where("id % 3 = 0 AND id < 64"), "id"
    ).union(build_key_bitmap(df.where("id < -100"), "id"))
    expected = [(key,) for key in range(-100, 200) if key % 3 or key >= 64]
    assert (
        sorted(collect_rows(filter_unprocessed_rows(df, "id", processed_bitmaps)))
        == expected
    )
    with pytest.raises(InputError, match="row_ord"):
        filter_unprocessed_rows(df, "row_ord", processed_bitmaps)
