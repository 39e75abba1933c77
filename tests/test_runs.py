"""Tests for run discovery, validation, timestamping and atomic publishing."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapledger import (
    Delivery,
    InputError,
    Run,
    RunError,
    compare_runs,
    read_group,
    reconcile,
)
from gapledger.plans.feeds.jobs import buyer_daily
from gapledger.plans.mapping.jobs import first_parents, mapping_warnings
from gapledger.plans.reconciliation.jobs import publish_report_run
from gapledger.plans.workbooks.jobs import workbook_feed_load
from gapledger.sources.aliases import ALIASES_SETTING
from gapledger.sources.csv_files import read_csv, write_csv
from gapledger.spec import BUYER, GROUP_COLUMNS, SERVER
from tests.support.example import FIRST, TABLES
from tests.support.tables import collect_rows, write_tables
from tests.support.workbooks import build_workbook


@pytest.fixture
def example(tmp_path) -> str:
    return write_tables(tmp_path / "input", **TABLES)


def _read_rows_in_file_order(run: Run, output_name: str, *columns: str) -> list[tuple]:
    files = sorted(Path(run.folder.path, output_name).glob("*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=list(columns)).to_pylist()
    ]


def test_outputs_are_written_in_sorted_order(spread_spark, awkward, folder):
    run = reconcile(spread_spark, awkward, folder.path)
    assert run.outputs == ["mapping", "report", "slice_days", "summary", "warnings"]
    for rows in (
        _read_rows_in_file_order(run, "report", *GROUP_COLUMNS, "row_pos"),
        _read_rows_in_file_order(run, "summary", "group_pos"),
    ):
        assert rows and rows == sorted(rows)


def test_reconciles_manual_exports_with_case_insensitive_file_names(
    spark, tmp_path, folder
):
    (tmp_path / "MAPPING.csv").write_bytes(
        b"\xef\xbb\xbfCreative ID,Studio ID,Server ID\r\n007,,1e5\r\n"
    )
    (tmp_path / "Buyer.CSV").write_text(
        'When,Note,Creative ID,Requested\n10/1/2025,"a\nb",007,50\n10/1/2025,,7,9\n'
    )
    (tmp_path / "server").mkdir()
    (tmp_path / "server" / "october.csv").write_text(
        "Server ID,Date,Impressions,Invalid Clicks\n1e5,2025-10-01,40,2\n"
    )

    run = reconcile(spark, str(tmp_path), folder.path)
    assert "warnings" not in run.outputs
    assert not [column for column in run.read("summary").columns if "studio" in column]
    report_df = read_group(run, "server", "1e5")
    assert {"server_invalid_clicks", "buyer_wins", "server_total_impressions"} <= set(
        report_df.columns
    )
    assert not {
        "server_invalid_impressions",
        "studio_id",
        "clicks_vs_studio_pct",
    } & set(report_df.columns)
    rows = collect_rows(
        report_df, "report_date", "creative_ids", "requested_vs_server_pct"
    )
    assert rows == [(FIRST, "007", 20), (None, "007", 20)]
    with pytest.raises(KeyError):
        read_group(run, "studio", "1e5")


def test_exports_and_workbooks_support_table_and_header_aliases(spark, tmp_path):
    session = spark.newSession()
    aliases = '{"tables": {"Media": "Buyer"}, "headers": {"Ad": "Creative ID", "Asks": "Requested"}}'
    session.conf.set(ALIASES_SETTING, aliases)
    sheet = [["Date", "Ad", "Asks"], ["2025-10-01", "c", "5"]]
    (tmp_path / "MEDIA.csv").write_text("\n".join(map(",".join, sheet)))
    (tmp_path / "book.xlsx").write_bytes(
        build_workbook({"Mapping": [["Ad", "Studio ID", "Server ID"]], "media": sheet})
    )
    assert collect_rows(
        buyer_daily(session, str(tmp_path)), "creative_id", "buyer_requested"
    ) == [("c", 5)]
    assert collect_rows(
        workbook_feed_load(session, str(tmp_path)), "feed_id", "buyer_requested"
    ) == [("c", 5)]


def test_mapping_without_row_ord_uses_file_order(spark, tmp_path):
    (tmp_path / "mapping.csv").write_text(
        "Creative ID,Studio ID,Server ID\nc,,9\nc,,1\n"
    )
    assert collect_rows(
        first_parents(spark, str(tmp_path)), "child_id", "server_id"
    ) == [("c", "9")]


def test_full_run_can_be_compared_with_run_without_delivery(spark, example, folder):
    full_run = reconcile(spark, example, folder.path)
    assert compare_runs(
        full_run, reconcile(spark, example, folder.path, delivery=None)
    ).isEmpty()


def test_invalid_inputs_raise_before_writing_output(spark, tmp_path, folder):
    with pytest.raises(InputError, match="id_mapping"):
        reconcile(spark, str(tmp_path), folder.path)
    (tmp_path / "mapping.csv").write_text("Creative ID,Studio ID,Server ID\n")
    (tmp_path / "studio.csv").write_text("Date,studio id\n")
    with pytest.raises(InputError, match="Studio ID"):
        reconcile(spark, str(tmp_path), folder.path)
    assert not folder.exists()


def test_runs_never_overwrite_each_other(folder):
    first_run = Run.start(folder, {"about": 1})
    first_run.finish()
    second_run = Run.start(folder, {"about": 1}, resume=True)
    third_run = Run.start(folder, {"about": 2}, resume=True)
    assert first_run.stamp < second_run.stamp < third_run.stamp
    with pytest.raises(RunError, match="finished"):
        Run.start(folder, {"about": 1}, stamp=first_run.stamp)
    with pytest.raises(RunError, match="finished"):
        first_run.write("more", lambda: folder.spark.range(1))
    with pytest.raises(RunError, match="other settings"):
        Run.start(folder, {"about": 2}, stamp=second_run.stamp)
    with pytest.raises(ValueError, match="YYYYMMDD_HHMMSS"):
        Run.start(folder, {}, stamp="../elsewhere")


def test_report_can_be_partitioned_by_group(spark, example, folder):
    run = reconcile(
        spark,
        example,
        folder.path,
        feeds=[BUYER, SERVER],
        delivery=Delivery("csv", False, True),
    )
    group_names = [
        name.removeprefix("group_folder=").rpartition("-")[0]
        for name in (run.folder / "report").names()
    ]
    assert group_names == ["creative_1007", "server_D1", "server_D2", "studio_sc"]
    assert collect_rows(
        read_group(run, "server", "D2"), "creative_ids", "buyer_requested"
    ) == [(None, 50), (None, 50)]


def test_mapping_warnings_skips_write_when_empty(spark, example, folder):
    assert mapping_warnings(spark, example, folder.path).isEmpty()
    assert not folder.exists()


def test_csv_round_trip_preserves_all_values(spark, folder):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a"\\\0\n\r, #', repeat=length)
    ]
    values += ["007", "ü😀", "\N{BYTE ORDER MARK}x", None]
    table = pa.table({"first": values, "last": values[::-1]})
    write_csv(spark.createDataFrame(table).repartition(3), folder.path)
    assert set(collect_rows(read_csv(spark, folder.path))) == set(
        zip(values, values[::-1])
    )
