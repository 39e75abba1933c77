"""Tests that daily report rows are assigned to their slice's range partition without a join."""

from __future__ import annotations

import re

import pytest

from gapledger import Alignment, Inputs, Reports
from gapledger.operators.ordering import RANGE_ID_COLUMN, RangePartitionedWindow
from gapledger.storage.workspace import stored
from tests.support.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("n_rows", "n_ranges"), [(0, 3), (3, 7), (50, 1), (200, 8), (200, 13)]
)
def test_locate_assigns_rows_to_correct_range_partition(spark, n_rows, n_ranges):
    name_expr = "array('a', 'B', 'é', '😀', '￮')[id % 5] AS name"
    df = spark.range(n_rows).selectExpr(
        "id % 3 * 5000000000 AS scope", name_expr, "string(id) AS place"
    )
    window = RangePartitionedWindow.of(df, ["scope", "name"], "place", n_ranges)
    assert_same_rows(
        collect_rows(window.locate(df), "place", RANGE_ID_COLUMN),
        collect_rows(window.rows, "place", RANGE_ID_COLUMN),
    )


def test_daily_report_rows_are_shuffled_once(spread_spark, awkward, capsys):
    alignment = Alignment.of_inputs(Inputs.read(spread_spark, awkward))
    Reports.of(alignment.hierarchy, stored(alignment.per_slice())).rows().explain(
        "formatted"
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange\nInput .*report_date", capsys.readouterr().out
            )
        )
        == 1
    )
