"""Tests for vendor CSV ingestion, date range filtering and per-group handover files."""

from __future__ import annotations

import csv
import gzip
import re
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapledger import Days, InputError, finished_runs
from gapledger.cli import main
from gapledger.functions.cells import to_day_as
from gapledger.plans.feeds.jobs import buyer_daily, buyer_rows_clean, feeds_daily
from gapledger.plans.mapping.jobs import first_parents
from gapledger.plans.reconciliation.jobs import group_handover_files
from gapledger.sources.aliases import ALIASES_SETTING
from gapledger.sources.csv_files import read_csv_by_header
from gapledger.spec import DAY, GROUP_COLUMNS
from tests.support.example import TABLES
from tests.support.tables import assert_same_rows, collect_rows, write_tables

_DATE_FORMATS = ("yyyy/M/d", "MMM d, yyyy", "d-MMM-yyyy", "d/M/yyyy")
_JANUARY_5 = date(2026, 1, 5)


def _write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


@pytest.mark.parametrize(
    ("date_format", "dated", "undated"),
    [
        (
            "yyyy/M/d",
            ["2026/1/5", "\xa02026/01/05T23:00-08:00"],
            ["2026/2/30", "0000/1/5", "2026/1/5x", "2026/1"],
        ),
        (
            "MMM d, yyyy",
            ["JAN 5, 2026", "jan 05, 2026 9 am"],
            ["January 5, 2026", "Jan 5 2026", "Mai 5, 2026"],
        ),
        (
            "dd.MM.yyyy",
            ["05.01.2026"],
            ["5.1.2026", "05x01x2026", "05.01.26", "", None],
        ),
        ("d MMMM yyyy", ["5 January 2026"], ["5 Jan 2026"]),
        ("yyyyMMdd", ["20260105"], ["46031", "202601051"]),
    ],
)
def test_parses_custom_date_formats(spark, date_format, dated, undated):
    cells_df = spark.createDataFrame(list(zip(dated + undated)), "cell STRING")
    assert collect_rows(cells_df.select(to_day_as("cell", date_format))) == [
        (_JANUARY_5,)
    ] * len(dated) + [(None,)] * len(undated)


@pytest.mark.parametrize("date_format", ["yy/M/d", "M/d", "yyyy-MM-dd HH"])
def test_rejects_invalid_date_format(date_format):
    with pytest.raises(ValueError, match="a year, a month and a day"):
        to_day_as("cell", date_format)


def test_reads_exports_with_mixed_headers_and_date_formats(spread_spark, tmp_path):
    files = {
        "buyer/jan [1] 100%.csv": "Date,Creative ID,Requested,clicks\n2026-01-05,c,1,9\n05/01/2026,c,2,9\n",
        "buyer/feb.csv": 'Wins,Requested,Creative ID,Date\n7,10,c,"Jan 5, 2026"\n1,20,c,25/01/2026\n',
        "buyer/mar.csv.gz": ",Creative ID,clicks,Clicks,Clicks\n05-Jan-2026,c,9,3,9\n",
        "buyer/nothing.csv": "",
        "server.csv": "Server ID\n",
        "studio.csv": "Studio ID\n",
    }
    source = _write_files(tmp_path, files)
    columns = [
        DAY,
        "n_rows",
        "n_rescued",
        "buyer_requested",
        "buyer_clicks",
        "buyer_wins",
    ]
    may_row = (date(2026, 5, 1), 1, 0, 2, 0, 0)
    assert sorted(collect_rows(feeds_daily(spread_spark, source), *columns)) == [
        (_JANUARY_5, 1, 0, 1, 0, 0),
        may_row,
    ]
    rows_with_fallbacks = collect_rows(
        feeds_daily(spread_spark, source, days=Days(date_formats=_DATE_FORMATS)),
        *columns,
    )
    assert sorted(rows_with_fallbacks) == [
        (_JANUARY_5, 3, 2, 11, 3, 7),
        (date(2026, 1, 25), 1, 1, 20, 0, 1),
        may_row,
    ]


@pytest.mark.parametrize(
    ("name", "text"), [("b.csv", "Date,creative id\n"), ("_b.csv", "Creative ID\n")]
)
def test_unreadable_file_raises_with_its_path_before_writing_output(
    spark, tmp_path, folder, name, text
):
    files = {
        "buyer/a.csv": "Creative ID\n",
        "server.csv": "Server ID",
        "studio.csv": "Studio ID",
    }
    files[f"buyer/{name}"] = text
    with pytest.raises(InputError, match=f"buyer/{name}"):
        feeds_daily(spark, _write_files(tmp_path, files), folder.path)
    assert not folder.exists()


@pytest.mark.parametrize(
    ("note", "is_split"), [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, note, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    _write_files(
        tmp_path,
        {
            "large.csv": "ID,Note\r\n"
            + "".join(f"{row_id},{note}\r\n" for row_id in range(300))
        },
    )
    [df] = read_csv_by_header(session, str(tmp_path), split_above=1000).values()
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split
    assert_same_rows(
        collect_rows(df),
        [(str(row_id), note[1:-1].replace('""', '"')) for row_id in range(300)],
    )


def test_multi_file_mapping_rows_are_numbered_in_file_order(spark, tmp_path):
    files = {
        "mapping/part1.csv": "Creative ID,Studio ID,Server ID\nc,,first\nc,,second\n",
        "mapping/part2.csv": "Creative ID,Studio ID,Server ID\n" + "c,,later\n" * 500,
        "mapping/part3.csv": "Server ID,Studio ID,Creative ID,Note\nlast,,c,\nonly,,d,\n",
    }
    parents = collect_rows(
        first_parents(spark, _write_files(tmp_path, files)),
        "child_id",
        "row_ord",
        "server_id",
    )
    assert sorted(parents) == [("c", 1, "first"), ("d", 504, "only")]


def test_cli_accepts_aliases_date_formats_and_date_range(
    spark, tmp_path, folder, request
):
    request.addfinalizer(lambda: spark.conf.unset(ALIASES_SETTING))
    files = {
        "names.json": '{"tables": {"Media": "buyer"}, "headers": {"Ad": "Creative ID"}}',
        "mapping.csv": "Ad,Studio ID,Server ID\nc,,v\n",
        "media.csv": "Date,Ad,Requested\n4.1.2026,c,1\n5.1.2026,c,10\n2026-01-05,c,100\n2026-01-06,c,1000\n",
    }
    options = [
        "--alias-file",
        str(tmp_path / "names.json"),
        "--date-format",
        "d.M.yyyy",
    ]
    options += ["--first-day", "2026-01-05", "--last-day", "2026-01-05"]
    main(["reconcile_report", _write_files(tmp_path, files), folder.path, *options])
    [run] = finished_runs(spark, folder.path)
    assert collect_rows(run.read("summary"), "buyer_requested") == [(110,)]


def test_single_day_run_prunes_partitions(spark, awkward, folder, capsys):
    buyer_rows_clean(spark, awkward, (folder / "buyer").path)
    single_day_df = buyer_daily(
        spark, folder.path, days=Days("2026-02-20", "2026-02-20")
    )
    single_day_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*report_date#\d+ <= 2026-02-20", capsys.readouterr().out
    )
    assert_same_rows(
        collect_rows(single_day_df),
        collect_rows(buyer_daily(spark, awkward).where(f"{DAY} = '2026-02-20'")),
    )


def _read_handover_files(spark, output_dir) -> dict[tuple[str, str], list[list[str]]]:
    """Return each group's CSV rows from the latest run, parsed without Spark."""
    handover_dir = Path(
        finished_runs(spark, output_dir.path)[-1].folder.path, "handover"
    )
    rows_by_group = {}
    for *group, layout, group_folder in collect_rows(
        spark.read.parquet(str(handover_dir / "index")),
        *GROUP_COLUMNS,
        "layout",
        "group_folder",
    ):
        [csv_path] = (handover_dir / layout / f"group_folder={group_folder}").glob(
            "*.csv"
        )
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            rows_by_group[tuple(group)] = list(csv.reader(csv_file))
    return rows_by_group


def test_group_file_has_only_applicable_columns_and_grand_total(
    spark, tmp_path, folder
):
    group_handover_files(spark, write_tables(tmp_path / "input", **TABLES), folder.path)
    files = _read_handover_files(spark, folder)
    assert set(files) == {
        ("server", "D1"),
        ("server", "D2"),
        ("studio", "sc"),
        ("creative", "1007"),
    }
    count_headers = [
        "Requested Impressions",
        "Shown Impressions",
        "Clicks",
        "Raw Clicks",
        "Win Count",
    ]
    assert files["creative", "1007"] == [
        ["date", "Buyer Creative ID", *(f"Buyer {header}" for header in count_headers)],
        ["2025-10-01", "1007", "10", "9", "1", "1", "12"],
        ["Grand Total", "1007", "10", "9", "1", "1", "12"],
    ]
    total_row = dict(zip(files["server", "D1"][0], files["server", "D1"][-1]))
    assert len(total_row) == 29 and (
        total_row["Server Placement ID"],
        total_row["Studio Placement ID"],
    ) == ("D1", "")
    assert total_row["Buyer Requested Impressions vs Server Impressions %"] == "3.12"


def test_group_files_match_report_and_control_totals(spread_spark, awkward, folder):
    control_totals = collect_rows(
        group_handover_files(spread_spark, awkward, folder.path)
    )
    expected = []
    files = _read_handover_files(spread_spark, folder)
    report = sorted(
        collect_rows(finished_runs(spread_spark, folder.path)[0].read("report")),
        key=lambda row: row[:3],
    )
    for group, report_rows in groupby(report, key=lambda row: row[:2]):
        headers, *csv_rows = files.pop(group)
        n_text_columns = 1 + sum(header.endswith(" ID") for header in headers)
        for row, csv_row in zip(report_rows, csv_rows, strict=True):
            csv_values = [
                *filter(None, csv_row[:n_text_columns]),
                *(float(cell) for cell in csv_row[n_text_columns:] if cell),
            ]
            assert csv_values == [
                str(row[4] or "Grand Total"),
                *(value for value in row[5:] if value is not None),
            ]
        for column_number, (header, *details, total) in enumerate(
            zip(headers, *csv_rows), 1
        ):
            if column_number <= n_text_columns:
                control_values = [*details, total][0] or None, total or None, None, None
            else:
                control_values = (
                    None,
                    None,
                    float(total) if total else None,
                    sum((abs(float(c or 0)) for c in details), 0.0),
                )
            expected.append(
                (
                    *group,
                    column_number,
                    header,
                    sum(map(bool, details)),
                    *control_values,
                )
            )
    assert not files
    assert_same_rows(control_totals, expected)


def test_empty_input_produces_no_group_files(spark, empty):
    assert group_handover_files(spark, empty).isEmpty()
