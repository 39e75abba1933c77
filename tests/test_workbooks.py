"""Tests that compare the workbook jobs with a pure-Python reference reconciliation of each file."""

from __future__ import annotations

import os
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cache

import pyarrow.parquet as pq
import pytest

from gapledger import reconcile_workbooks
from gapledger.maintained.workbook_figures import LatestFigures, WorkbookDaily
from gapledger.plans.workbooks import jobs
from gapledger.sources.workbooks import read_uploads
from gapledger.spec import (
    COUNTS,
    FEED_BY_METRIC,
    FEEDS,
    GAPS,
    OPTIONAL_COUNTS,
    SERVER,
    STUDIO,
)
from gapledger.streaming.jobs import stream_workbook_inbox
from gapledger.streaming.workbook_inbox import WorkbookInboxStream
from tests.support import by_hand
from tests.support.faults import stopping_before
from tests.support.tables import assert_same_rows, collect_rows, write_tables
from tests.support.workbooks import (
    RawCell,
    extract_cells,
    build_corrupt_workbook,
    build_workbook,
)

_ID_HEADERS = ["Creative ID", "Studio ID", "Server ID"]
_MAPPING = [
    _ID_HEADERS,
    [7, "s", 600],
    [],
    ["8", "t", "6,00"],
    ["8", None, None],
    [None, "s", 601],
    ["9", "u"],
]
_BUYER = [
    ["Note", "Date", "Creative ID", "Requested", "Requested", "shown", "Date"],
    [
        None,
        RawCell("<v>46031.5</v>", 's="2"'),
        " 7 ",
        100,
        1,
        2,
        "2020-01-01",
        "beyond the headers",
    ],
    ["x", "1/9/2026", 8, "50.5"],
    [None, 46031, 9, 30],
]
_SERVER = [
    [None, "Server ID", "Impressions", "Invalid Clicks"],
    ["2026-01-09", 600, 140, 2],
    ["2026-01-10", 600, 0],
]
_STUDIO = [
    ["Date", "Studio ID", "Loaded"],
    ["2026-01-09", "s", 90],
    ["2026-01-11", "u", 5],
]

# Synthetic uploads, some of them intentionally invalid.
_FILES = [
    build_workbook(
        {
            "studio": _STUDIO,
            "SERVER": _SERVER,
            "Read me": [["hello"]],
            "Buyer": _BUYER,
            "Mapping": _MAPPING,
        }
    ),
    build_workbook({"Mapping": _MAPPING, "Buyer": _BUYER + _BUYER[1:]}),
    build_workbook(
        {"Mapping": [_ID_HEADERS, [7, None, 602]], "Buyer": _BUYER, "Studio": _STUDIO},
        from_1904=True,
    ),
    build_workbook(
        {
            "Mapping": _MAPPING,
            "Server": _SERVER[:1],
            "Studio": [["Studio ID", "Clicks"], ["2026-01-09", 4]],
        }
    ),
    build_workbook({"Mapping": _MAPPING[:1]}),
    build_workbook({"Mapping": [["Creative ID", "Studio ID "]], "Buyer": []}),
    build_workbook({"Mapping": _MAPPING, "Studio": [], "Server": [[], *_SERVER]}),
    build_workbook({"Notes": []}),
    b"Creative ID,Studio ID,Server ID\n",
    None,
]


@dataclass
class Upload:
    id: int
    name: str
    sheets: dict | None

    def column(self, sheet: str, header: str) -> int | None:
        return min(
            (
                col
                for (row, col), text in self.sheets[sheet].items()
                if (row, text) == (1, header)
            ),
            default=None,
        )

    def rows(self, sheet: str, columns: list[int | None]) -> list[list]:
        cells = self.sheets[sheet]
        return [
            [cells.get((row, col)) for col in columns]
            for row in sorted({row for row, _ in cells} - {1})
        ]

    @property
    def finding(self) -> tuple:
        if self.sheets is None or "mapping" not in self.sheets:
            return "unreadable" if self.sheets is None else "no_mapping", None, None
        required = [("mapping_column", "mapping", header) for header in _ID_HEADERS]
        required += [
            ("feed_key", feed.name, feed.id_header)
            for feed in FEEDS
            if feed.name in self.sheets
        ]
        return next(
            (rule for rule in required if not self.column(*rule[1:])),
            ("ok", None, None),
        )

    @property
    def mapping(self) -> list[tuple]:
        rows = self.rows(
            "mapping", [self.column("mapping", header) for header in _ID_HEADERS]
        )
        return [tuple(map(by_hand.as_id, row)) for row in rows]

    @property
    def feeds(self) -> dict:
        def get_column_indexes(feed):
            headers = [feed.id_header, *feed.count_headers.values()]
            return [
                self.column(feed.name, "Date") or 1,
                *(self.column(feed.name, header) for header in headers),
            ]

        return {
            feed: self.rows(feed.name, get_column_indexes(feed))
            for feed in FEEDS
            if feed.name in self.sheets
        }

    @property
    def groups(self) -> list[by_hand.Group]:
        return by_hand.build_groups(self.mapping, self.feeds)

    @property
    def hidden(self) -> set[str]:
        return {
            count
            for feed in self.feeds
            for count, header in feed.count_headers.items()
            if count in OPTIONAL_COUNTS and not self.column(feed.name, header)
        }

    @property
    def days(self) -> list[tuple]:
        return [
            (feed.name, *key, sums["n_rows"], *map(sums.get, COUNTS))
            for feed, rows in self.feeds.items()
            for key, sums in by_hand.sum_by_id_and_day(feed, rows).items()
        ]


@cache
def _read_uploads(source: str) -> list[Upload]:
    """Read the uploads in order of upload time, oldest first."""
    files = pq.read_table(f"{source}/workbook_files.parquet").to_pylist()
    files.sort(key=lambda file: (file["uploaded_at"], file["workbook_id"]))
    return [
        Upload(
            file["workbook_id"], file["file_name"], extract_cells(file["file_bytes"])
        )
        for file in files
    ]


def _read_valid_uploads(source: str) -> list[Upload]:
    return [upload for upload in _read_uploads(source) if upload.finding[0] == "ok"]


def _expected_report(source: str) -> list[tuple]:
    return [
        (
            upload.id,
            group.level,
            group.key,
            position,
            *(row | dict.fromkeys(upload.hidden)).values(),
        )
        for upload in _read_valid_uploads(source)
        for group in upload.groups
        for position, row in enumerate(group.report(), 1)
    ]


def _expected_latest(source: str) -> list[tuple]:
    versions_by_key = defaultdict(list)
    for upload in _read_valid_uploads(source):
        for daily_row in upload.days:
            versions_by_key[daily_row[:3]].append((upload.id, daily_row[4:]))
    return [
        (*key, versions[-1][0], len(versions), *versions[-1][1])
        for key, versions in versions_by_key.items()
    ]


def _expected_ledger(source: str) -> list[tuple]:
    def compute_counts(upload: Upload) -> tuple:
        row_types = [
            row["row_type"] for group in upload.groups for row in group.report()
        ]
        creatives = [creative for creative, *_ in set(upload.mapping) if creative]
        n_warnings = len(
            {creative for creative in creatives if creatives.count(creative) > 1}
        )
        return (
            True,
            len(upload.groups),
            row_types.count("total"),
            row_types.count("detail"),
            n_warnings,
        )

    rejected = (False, None, None, None, None)
    return [
        (
            upload.id,
            *(compute_counts(upload) if upload.finding[0] == "ok" else rejected),
        )
        for upload in _read_uploads(source)
    ]


@pytest.fixture(scope="module")
def built(tmp_path_factory) -> str:
    files = [
        (index, "same.xlsx", datetime(2026, 2, 9 - index // 2), content)
        for index, content in enumerate(_FILES)
    ]
    return write_tables(tmp_path_factory.mktemp("uploads"), workbook_files=files)


@pytest.fixture(params=["built", "campaign", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def session(request, source, built):
    return request.getfixturevalue("spread_spark" if source == built else "spark")


def test_cells(session, source):
    expected = [
        (upload.id, name, row, col, cells.get((1, col)), text)
        for upload in _read_uploads(source)
        for name, cells in (upload.sheets or {}).items()
        for (row, col), text in cells.items()
        if row > 1
    ]
    assert_same_rows(collect_rows(jobs.workbook_cells(session, source)), expected)


def test_validation_and_quarantine(session, source, folder):
    expected = [
        (upload.id, upload.name, *upload.finding) for upload in _read_uploads(source)
    ]
    validation_df = jobs.workbook_validation(session, source, folder.path)
    assert_same_rows(collect_rows(validation_df), expected)
    quarantined = collect_rows(
        session.read.parquet((folder / "quarantine").path), *validation_df.columns
    )
    assert_same_rows(quarantined, [row for row in expected if row[2] != "ok"])


def test_column_presence(session, source):
    def get_column_presence(upload: Upload, feed) -> tuple:
        if feed.name not in upload.sheets:
            return False, None, None, None, None
        present = [
            count
            for count, header in feed.count_headers.items()
            if upload.column(feed.name, header)
        ]
        missing = [count for count in feed.counts if count not in present]
        date_column = upload.column(feed.name, "Date")
        return (
            True,
            date_column or 1,
            bool(date_column),
            ",".join(present),
            ",".join(missing),
        )

    readable_uploads = [
        upload for upload in _read_uploads(source) if upload.sheets is not None
    ]
    expected = [
        (upload.id, feed.name, *get_column_presence(upload, feed))
        for upload in readable_uploads
        for feed in FEEDS
    ]
    assert_same_rows(
        collect_rows(jobs.workbook_column_presence(session, source)), expected
    )


def test_feed_load(session, source):
    expected = [
        (upload.id, *daily_row)
        for upload in _read_valid_uploads(source)
        for daily_row in upload.days
    ]
    assert_same_rows(collect_rows(jobs.workbook_feed_load(session, source)), expected)


def test_latest_figures(session, source):
    assert_same_rows(
        collect_rows(jobs.workbook_latest_figures(session, source)),
        _expected_latest(source),
    )


def test_mapping_drift(session, source):
    parents_by_creative = defaultdict(dict)
    for upload in _read_valid_uploads(source):
        for creative, studio, server in upload.mapping:
            parents_by_creative[creative].setdefault(upload.id, (studio, server))
    expected = [
        (
            creative,
            len(history),
            len(set(history.values())),
            list(history)[-1],
            *list(history.values())[-1],
        )
        for creative, history in parents_by_creative.items()
        if creative and len(set(history.values())) > 1
    ]
    assert_same_rows(
        collect_rows(jobs.workbook_mapping_drift(session, source)), expected
    )


def test_report(session, source):
    assert_same_rows(
        collect_rows(jobs.workbook_reconcile_report(session, source)),
        _expected_report(source),
    )


def _expected_summaries(upload: Upload, groups: list[by_hand.Group]) -> Iterator[dict]:
    has_studio = any(STUDIO in group.blocks for group in groups)
    for group in groups:
        entries = group.total_entries()
        row = {
            "workbook_id": upload.id,
            "group_level": group.level,
            "group_key": group.key,
        }
        row |= {f"{feed.name}_present": feed in group.blocks for feed in FEEDS}
        row |= {"server_present": any(feed == SERVER for feed, *_ in entries)}
        row |= group.figures(entries, rounded=True)
        yield {
            name: value
            for name, value in row.items()
            if has_studio or "studio" not in name
        }


def _expected_group_columns(upload: Upload, group: by_hand.Group) -> list[str]:
    metrics = [
        metric for metric, feed in FEED_BY_METRIC.items() if feed in group.blocks
    ]
    hidden = upload.hidden
    return [
        "report_date",
        *(
            name
            for name, feed in zip(["creative_ids", "server_id", "studio_id"], FEEDS)
            if feed in group.blocks
        ),
        *(metric for metric in metrics if metric not in hidden),
        *(gap.name for gap in GAPS if gap.base in metrics and gap.other in metrics),
    ]


def test_summary(session, source):
    summary_df = jobs.workbook_reconcile_summary(session, source)
    expected = [
        row
        for upload in _read_valid_uploads(source)
        for row in _expected_summaries(upload, upload.groups)
    ]
    assert_same_rows(
        collect_rows(summary_df),
        [tuple(map(row.get, summary_df.columns)) for row in expected],
    )


def test_report_layout(session, source):
    def build_layout_row(upload: Upload, group: by_hand.Group) -> tuple:
        columns = _expected_group_columns(upload, group)
        return upload.id, group.level, group.key, len(columns), ",".join(columns)

    expected = [
        build_layout_row(upload, group)
        for upload in _read_valid_uploads(source)
        for group in upload.groups
        if group.total_entries()
    ]
    assert_same_rows(
        collect_rows(jobs.workbook_report_layout(session, source)), expected
    )


def test_inbox_stream_processes_workbooks_exactly_once_after_restart(
    spark, built, folder
):
    with stopping_before("batches/2"):
        stream_workbook_inbox(spark, built, folder.path)
    assert_same_rows(
        collect_rows(stream_workbook_inbox(spark, built, folder.path)),
        _expected_ledger(built),
    )
    results = WorkbookInboxStream(folder).results
    assert_same_rows(collect_rows(results.read("report")), _expected_report(built))
    assert sorted(collect_rows(results.read("rejected"), "workbook_id", "verdict")) == [
        (5, "mapping_column"),
        (6, "feed_key"),
        (7, "no_mapping"),
        (8, "unreadable"),
        (9, "unreadable"),
    ]


def test_restarted_run_skips_processed_workbooks(spark, built, folder):
    with stopping_before("batches/2"):
        reconcile_workbooks(spark, built, folder.path, n_batches=2)
    results = reconcile_workbooks(spark, built, folder.path)
    assert len(folder.names()) == 1 and results.folder.names() == ["1", "2"]
    assert_same_rows(collect_rows(results.read("report")), _expected_report(built))

    report_df = results.read_group(0, "server", "600")
    assert "server_invalid_clicks" in report_df.columns
    assert not {"server_invalid_impressions", "studio_clicks"} & set(report_df.columns)
    assert collect_rows(report_df, "studio_id", "buyer_requested") == [
        ("s", 100),
        ("t", 50.5),
        (None, 150.5),
    ]


def test_reloading_workbook_replaces_its_rows(spark, built, folder):
    uploads_df = read_uploads(spark, built)
    table = WorkbookDaily(folder)
    table.load(uploads_df)
    table.load(uploads_df.where("workbook_id IN (1, 9)").replace(9, 0, "workbook_id"))
    expected = [
        (upload.id, *daily_row)
        for upload in _read_valid_uploads(built)
        if upload.id != 0
        for daily_row in upload.days
    ]
    assert_same_rows(collect_rows(table.read()), expected)


def test_latest_figures_upsert_is_idempotent_and_order_independent(
    spark, built, folder
):
    uploads_df = read_uploads(spark, built)
    table = LatestFigures(folder)
    for predicate in ("workbook_id = 1", "true", "workbook_id = 0"):
        table.upsert(uploads_df.where(predicate))
    assert_same_rows(collect_rows(table.read()), _expected_latest(built))


def test_batch_and_streaming_jobs_read_every_workbook_in_folder(
    spark, tmp_path, folder
):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    valid_files = {
        "good one.XLSX": _FILES[0],
        "_march.xlsx": _FILES[0],
        "_a=b.xlsx": _FILES[0],
        ".quiet.xlsx": _FILES[0],
    }
    invalid_files = {"bad.xlsx": _FILES[8], "empty.xlsx": b"", "_empty.xlsx": b""}
    invalid_files |= {
        f"{codec}.xlsx": build_corrupt_workbook(codec)
        for codec in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    }
    for name, content in {
        **valid_files,
        **invalid_files,
        "notes.txt": b"ignored",
    }.items():
        (inbox / name).write_bytes(content)
    validation_rows = collect_rows(
        jobs.workbook_validation(spark, str(inbox)), "file_name", "verdict"
    )
    assert sorted(validation_rows) == sorted(
        (name, "ok" if name in valid_files else "unreadable")
        for name in valid_files | invalid_files
    )

    job = WorkbookInboxStream(folder)
    expected = [(False, None)] * len(invalid_files) + [(True, 4)] * len(valid_files)
    job.start_on_folder(str(inbox)).awaitTermination()
    assert sorted(collect_rows(job.read(), "accepted", "n_groups")) == expected
    (inbox / "_april.xlsx").write_bytes(_FILES[0])
    job.start_on_folder(str(inbox)).awaitTermination()
    assert sorted(collect_rows(job.read(), "accepted", "n_groups")) == [
        *expected,
        (True, 4),
    ]


def test_feed_load_upserts_workbook_without_rewriting_others(spark, tmp_path, folder):
    def write_and_load(name: str, requested: int, mtime: int):
        buyer_rows = [
            ["Date", "Creative ID", "Requested"],
            ["2026-01-01", name, requested],
        ]
        file = tmp_path / name / "upload.xlsx"
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(build_workbook({"Mapping": _MAPPING, "Buyer": buyer_rows}))
        os.utime(file, (mtime, mtime))
        return jobs.workbook_feed_load(spark, str(file.parent), folder.path)

    files_after_a = set(write_and_load("a", 1, 10**9).inputFiles())
    files_after_b = set(write_and_load("b", 2, 10**9).inputFiles())
    reloaded_df = write_and_load("a", 3, 10**9 + 60)
    assert (
        files_after_a < files_after_b
        and set(reloaded_df.inputFiles()) & files_after_b
        == files_after_b - files_after_a
    )
    assert sorted(collect_rows(reloaded_df, "feed_id", "buyer_requested")) == [
        ("a", 3),
        ("b", 2),
    ]


def test_aliased_totals(session, source):
    sheet_aliases = {
        "links": "mapping",
        "media": "buyer",
        "ad server": "server",
        "creatives": "studio",
    }
    header_aliases = dict.fromkeys(["Day", "date", "Report day"], "Date")
    header_aliases |= {
        "Placement": "Server ID",
        "shown": "Shown",
        "Invalid Clicks ": "Invalid Clicks",
    }
    expected = []
    for file in pq.read_table(f"{source}/workbook_files.parquet").to_pylist():
        upload = Upload(
            file["workbook_id"], "", extract_cells(file["file_bytes"], sheet_aliases)
        )
        for name, cells in list((upload.sheets or {}).items()):
            for coord in sorted(
                coord
                for coord in cells
                if coord[0] == 1 and cells[coord] in header_aliases
            ):
                cells[coord] = (
                    cells[coord]
                    if upload.column(name, header_aliases[cells[coord]])
                    else header_aliases[cells[coord]]
                )
            upload.sheets.setdefault(sheet_aliases.get(name, name), cells)
        for group in upload.groups if upload.finding[0] == "ok" else ():
            totals = group.figures(group.total_entries(), rounded=True)
            expected.append((upload.id, group.level, group.key, *totals.values()))
    assert_same_rows(
        collect_rows(jobs.workbook_alias_reconcile(session, source)), expected
    )


def test_alias_resolution_prefers_canonical_name_then_leftmost_match(spark, tmp_path):
    aliases_json = '{"tables": {"DSP": "Buyer", "Ads": "Buyer", "IDs": "Mapping"}, "headers": {"A": "Clicks", "B": "Clicks"}}'
    (tmp_path / "names.json").write_text(aliases_json)
    sheets = {
        "IDs": [["no mapping"]],
        "ADS": [["Date", "Creative ID", "B", "A"], ["2026-01-01", "c", 1, 2]],
        "dsp": [["no buyer"]],
        "Server": [["Date", "Server ID", "A", "Clicks"], ["2026-01-01", "v", 3, 4]],
        "mapping": [_ID_HEADERS, ["c", None, "v"]],
    }
    (tmp_path / "own.xlsx").write_bytes(build_workbook(sheets))
    totals_df = jobs.workbook_alias_reconcile(
        spark, str(tmp_path), alias_file=str(tmp_path / "names.json")
    )
    assert collect_rows(totals_df, "group_key", "buyer_clicks", "server_clicks") == [
        ("v", 1, 4)
    ]


def _expected_sheets(
    upload: Upload, summary_columns: list[str]
) -> list[tuple[str, list[list]]]:
    rows = set(upload.mapping)
    groups = sorted(upload.groups, key=lambda group: (group.key, group.level))
    parent_counts = {
        row[0]: [
            len({other[col] for other in rows if other[0] == row[0]}) for col in (1, 2)
        ]
        for row in rows
    }
    warnings = sorted(
        [creative, *counts]
        for creative, counts in parent_counts.items()
        if creative and max(counts) > 1
    )
    sheets = [("Mapping_Warnings", warnings)] if warnings else []
    for group in filter(by_hand.Group.total_entries, groups):
        report = [
            row | {"report_date": str(row["report_date"] or "Grand Total")}
            for row in group.report()
        ]
        columns = _expected_group_columns(upload, group)
        sheets.append(
            (
                f"Group_{group.key}"[:31],
                [[row[column] for column in columns] for row in report],
            )
        )
    summaries = _expected_summaries(upload, groups)
    return [
        *sheets,
        (
            "Summary",
            [
                [row[name] for name in summary_columns if name in row]
                for row in summaries
            ],
        ),
    ]


def test_report_files(session, source, empty, folder):
    actual = collect_rows(jobs.workbook_report_files(session, source, folder.path))
    expected = []
    summary_columns = jobs.workbook_reconcile_summary(session, empty).columns[1:]
    sheet_names = {r[:2]: r[4] for r in actual}
    for upload in _read_valid_uploads(source):
        used_names = set()
        for sheet_index, (name, rows) in enumerate(
            _expected_sheets(upload, summary_columns), 1
        ):
            if set(name) & set("[]:*?/\\") or name.lower() in used_names:
                name = sheet_names[upload.id, sheet_index]
            assert (
                len(name) <= 31
                and not set(name) & set("[]:*?/\\")
                and name.lower() not in used_names
            )
            used_names.add(name.lower())
            expected += [
                (
                    upload.id,
                    sheet_index,
                    row,
                    col,
                    name,
                    *((cell, None) if isinstance(cell, str) else (None, float(cell))),
                )
                for row, cells in enumerate(rows, 2)
                for col, cell in enumerate(cells, 1)
                if cell is not None
            ]
    assert_same_rows(actual, expected)
    [timestamp] = folder.names()
    assert len(
        (folder / timestamp / "reports").matching(f"*/report_{timestamp}.xlsx")
    ) == len(_read_valid_uploads(source))
