"""Tests for reconciliation rules, using an example campaign with hand-calculated results."""

from __future__ import annotations

import pytest

from gapledger import BUYER, SERVER, STUDIO, Alignment, InputError, Inputs, Reports
from gapledger.operators.mapping import clean_mapping, find_parent_conflicts
from gapledger.operators.report import summary
from gapledger.spec import FEEDS, GROUP_COLUMNS
from gapledger.storage.workspace import written
from tests.support.example import FIRST, MAPPING, SECOND, TABLES, THIRD
from tests.support.tables import make_feed_rows, collect_rows, write_tables


@pytest.fixture
def tables(spark, tmp_path):
    source = write_tables(tmp_path, **TABLES)
    roles = ["mapping", "buyer", "server", "studio"]
    return {
        role: spark.read.parquet(f"{source}/{name}.parquet")
        for role, name in zip(roles, TABLES)
    }


def _collect_summary(inputs: Inputs) -> dict:
    totals_df = Alignment.of_inputs(inputs, by=()).all_group_totals()
    return {
        (row.group_level, row.group_key): row for row in summary(totals_df).collect()
    }


def _build_report(inputs: Inputs):
    alignment = Alignment.of_inputs(inputs)
    return (
        Reports.of(alignment.hierarchy, written(alignment.per_slice()))
        .rows()
        .orderBy(*GROUP_COLUMNS, "row_pos")
    )


def test_report_rows_for_all_group_types(tables):
    columns = [
        "group_key",
        "row_pos",
        "studio_id",
        "report_date",
        "creative_ids",
        *(feed.lead for feed in FEEDS),
    ]
    assert collect_rows(
        _build_report(Inputs.of(**tables)),
        *columns,
        "requested_vs_server_pct",
        "requested_vs_studio_pct",
    ) == [
        ("1007", 1, None, FIRST, "1007", 10, None, None, None, None),
        ("1007", 2, None, None, "1007", 10, None, None, None, None),
        ("D1", 1, "sa", FIRST, "1001,1002", 200, 270, 190, -35, 5),
        ("D1", 2, "sa", THIRD, "1001,1002", 0, 40, 0, None, None),
        ("D1", 3, "sb", FIRST, "1003", 80, 270, 0, -237.5, 100),
        ("D1", 4, "sb", SECOND, "1003", 40, 0, 38, 100, 5),
        ("D1", 5, "sb", THIRD, "1003", 0, 40, 0, None, None),
        ("D1", 6, None, None, "1001,1002,1003,1004", 320, 310, 228, 3.12, 28.75),
        ("D2", 1, None, FIRST, "1005", 50, 60, None, -20, None),
        ("D2", 2, None, None, "1005", 50, 60, None, -20, None),
        ("sc", 1, "sc", FIRST, "1006", 30, None, 27, None, 10),
        ("sc", 2, "sc", None, "1006", 30, None, 27, None, 10),
    ]


def test_detail_row_is_omitted_only_when_all_metrics_are_zero(spark, tmp_path):
    source = write_tables(
        tmp_path,
        id_mapping=[(1, "cancels", None, None), (2, "zero", None, None)],
        buyer_feed=make_feed_rows(
            (FIRST, "cancels", 5, -5, 0, 0, 0),
            (FIRST, "zero", 5, 0, 0, 0, 0),
            (FIRST, "zero", -5, 0, 0, 0, 0),
        ),
    )
    assert collect_rows(
        _build_report(Inputs.read(spark, source)), "group_key", "row_pos", "row_type"
    ) == [
        ("cancels", 1, "detail"),
        ("cancels", 2, "total"),
        ("zero", 1, "total"),
    ]


def test_report_can_contain_only_total_rows(spark, tmp_path):
    source = write_tables(
        tmp_path,
        id_mapping=MAPPING,
        server_feed=make_feed_rows((FIRST, "D1", 0, 0, 0, 0)),
    )
    assert collect_rows(
        _build_report(Inputs.read(spark, source)), "group_key", "row_pos", "row_type"
    ) == [("D1", 1, "total")]


def test_group_without_data_has_only_summary_row(tables):
    empty_group = _collect_summary(Inputs.of(**tables))["server", "D3"]
    assert (
        empty_group.server_present,
        empty_group.studio_present,
        empty_group.buyer_present,
    ) == (False, True, True)
    assert (
        empty_group.buyer_requested,
        empty_group.server_impressions,
        empty_group.requested_vs_server_pct,
    ) == (0, 0, None)


@pytest.mark.parametrize(
    ("absent", "leads"),
    [
        (STUDIO, (1319, 310, None)),
        (SERVER, (320, None, 228)),
        (BUYER, (None, 310, 228)),
    ],
)
def test_each_feed_is_optional(tables, absent, leads):
    group = _collect_summary(Inputs.of(**tables | {absent.name: None}))["server", "D1"]
    assert tuple(group[feed.lead] for feed in FEEDS) == leads


def test_mapping_without_feeds_produces_summary_and_empty_report(tables):
    inputs = Inputs.of(tables["mapping"])
    assert len(_collect_summary(inputs)) == 5
    assert _build_report(inputs).isEmpty()


@pytest.mark.parametrize(
    ("row", "group", "requested", "impressions", "warnings"),
    [
        pytest.param(
            (10, "1002", "sb", "D1"),
            ("server", "D1"),
            420,
            310,
            [("1002", 2, 1)],
            id="counted twice",
        ),
        pytest.param(
            (10, "1009", "sa", "D4"),
            ("server", "D4"),
            200,
            0,
            [],
            id="a shared studio brings its creatives",
        ),
        pytest.param(
            (10, None, "sa", "D4"),
            ("server", "D4"),
            None,
            0,
            [],
            id="but only to a group with the block",
        ),
        pytest.param(
            (0, "1007", None, "D2"),
            ("creative", "1007"),
            10,
            60,
            [("1007", 1, 2)],
            id="first row wins",
        ),
        pytest.param(
            (10, "1004", "aa", "D2"),
            ("server", "D2"),
            999,
            60,
            [("1004", 2, 2)],
            id="only slices count",
        ),
        pytest.param(
            (10, "D2", None, None),
            ("creative", "D2"),
            0,
            None,
            [],
            id="levels are separate name spaces",
        ),
        pytest.param(
            (10, " ", "nan", None),
            ("server", "D1"),
            320,
            310,
            [],
            id="a blank row is ignored",
        ),
    ],
)
def test_totals_and_warnings_with_extra_mapping_row(
    spark, tmp_path, row, group, requested, impressions, warnings
):
    inputs = Inputs.read(
        spark, write_tables(tmp_path, **TABLES | {"id_mapping": [*MAPPING, row]})
    )
    totals = _collect_summary(inputs)[group]
    assert (totals.buyer_requested, totals.server_impressions) == (
        requested,
        impressions,
    )
    assert (
        collect_rows(find_parent_conflicts(clean_mapping(inputs.mapping))) == warnings
    )


def test_missing_counts_default_to_zero_and_date_falls_back_to_first_column(tables):
    server_df = tables["server"].selectExpr(
        "row_ord",
        "report_date AS `Day.of`",
        "server_id AS `Server ID`",
        "server_impressions",
    )
    inputs = Inputs.of(
        tables["mapping"],
        tables["buyer"],
        server_df,
        tables["studio"].drop("studio_clicks"),
    )
    group = _collect_summary(inputs)["server", "D1"]
    assert (
        group.server_total_impressions,
        group.server_clicks,
        group.clicks_vs_studio_pct,
    ) == (310, 0, 100)
    assert inputs.absent_counts == (*SERVER.counts[1:], "studio_clicks")


@pytest.mark.parametrize(
    ("table", "column"),
    [("mapping", "studio_id"), ("buyer", "creative_id"), ("server", "server_id")],
)
def test_missing_id_column_raises_with_table_and_column_name(tables, table, column):
    with pytest.raises(InputError, match=f"{table}.*{column}"):
        Inputs.of(**tables | {table: tables[table].drop(column)})
