"""Tests that tasks write and read report workbooks directly on mounted storage, and that the remote fallback matches."""

from __future__ import annotations

from datetime import datetime

from gapledger.plans.workbooks.jobs import workbook_report_files
from gapledger.publishing.report_books import read_report_workbooks, write_books
from gapledger.publishing.workbooks import WorkbookResults
from gapledger.storage.location import Location
from tests.support.tables import assert_same_rows, collect_rows, write_tables
from tests.support.workbooks import build_workbook


def test_driver_does_not_rename_or_list_report_files(
    spark, tmp_path, folder, monkeypatch
):
    mapping = [["Creative ID", "Studio ID", "Server ID"], ["c", "s", "v"]]
    content = build_workbook(
        {
            "Mapping": mapping,
            "Buyer": [["Date", "Creative ID", "Shown"], ["2026-01-01", "c", "5"]],
        }
    )
    uploads = [
        (workbook_id, "a.xlsx", datetime(2026, 1, 2), content)
        for workbook_id in (-1, 2)
    ]
    original_move_to = Location.move_to
    moved_names = []
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: (
            moved_names.append(target.name),
            original_move_to(source, target),
        ),
    )
    cells_df = workbook_report_files(
        spark, write_tables(tmp_path / "input", workbook_files=uploads), folder.path
    )
    assert not [
        name
        for name in (*moved_names, *cells_df.inputFiles())
        if name.endswith(".xlsx")
    ]

    [run_timestamp] = folder.names()
    results = WorkbookResults(folder / run_timestamp / "batches")
    accepted_df = results.ledger().select("workbook_id")
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    write_books(
        accepted_df,
        results.read("report"),
        results.read("summary"),
        None,
        run_timestamp,
        folder / "remote",
    )
    cell_rows = collect_rows(cells_df)
    assert (-1, 1, 3, 1, "Group_v", "Grand Total", None) in cell_rows
    assert_same_rows(
        cell_rows, collect_rows(read_report_workbooks(folder / "remote", accepted_df))
    )
