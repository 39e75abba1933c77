"""Tests for parsing ID, date and count cells, and for computing gaps."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gapledger.functions.cells import to_count, to_day, to_id
from gapledger.functions.figures import exceeds_limit, gap_pct
from tests.support import by_hand
from tests.support.tables import collect_rows

_CHARACTERS = "0129+-./,eET:d \t\n\x1f\x85\xa0\u2003\u200b٣"
_FRAGMENTS = [*_CHARACTERS, "2026-", "02-", "29", "/2024", "12/", "nan", "NaN", "0000-"]


def _assert_converts(spark, convert, expected: dict) -> None:
    cells_df = spark.createDataFrame(pa.table({"cell": list(expected)}))
    values = [
        value
        for (value,) in collect_rows(
            cells_df.select(convert("cell", cells_df.schema["cell"].dataType))
        )
    ]
    assert dict(zip(expected, values)) == expected


def test_to_id_strips_only_commas_and_surrounding_whitespace(spark):
    unchanged_ids = {
        text: text for text in ["007", "12e45678", "451.0", "nana", "\u200bx"]
    }
    blank_ids = dict.fromkeys(["", " , ", "NaN", "n,an\xa0", None])
    _assert_converts(
        spark,
        to_id,
        {
            "7,000,018": "7000018",
            "\t aB 1 ": "aB 1",
            "abcd\n": "abcd",
            **unchanged_ids,
            **blank_ids,
        },
    )


def test_to_id_converts_only_whole_numbers_to_digit_strings(spark):
    invalid_ids = dict.fromkeys([600.5, math.nan, math.inf, None])
    _assert_converts(
        spark,
        to_id,
        {600000145.0: "600000145", -0.0: "0", 1e20: "1" + 20 * "0", **invalid_ids},
    )
    _assert_converts(spark, to_id, {Decimal("12.00"): "12", Decimal("12.50"): None})
    _assert_converts(spark, to_id, {7: "7"})


def test_to_day_parses_date_ignoring_time_and_offset(spark):
    valid_dates = [
        "2025-10-01 23:59:00",
        "2025-10-01T23:59:00-05:00",
        "10/1/2025",
        " 2025-10-1\t",
        "10/01/2025 8:00\nx",
    ]
    invalid_dates = [
        "Grand Total",
        "2025-02-30",
        "45931",
        "25/01/2026",
        "2025-10",
        "2025-10-011",
        "0000-01-01",
        None,
    ]
    _assert_converts(
        spark,
        to_day,
        dict.fromkeys(valid_dates, date(2025, 10, 1)) | dict.fromkeys(invalid_dates),
    )


def test_to_count_parses_finite_decimals_and_defaults_to_zero(spark):
    valid_counts = {
        " 12 ": 12,
        "12.5": 12.5,
        "-3": -3,
        "1e3": 1000,
        "+7": 7,
        ".5": 0.5,
        "5.": 5,
        "1" + 25 * "0": 1e25,
    }
    invalid_counts = [
        "1,200",
        "12d",
        "oops",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "\x0112",
        ".",
        None,
    ]
    _assert_converts(spark, to_count, valid_counts | dict.fromkeys(invalid_counts, 0))
    _assert_converts(spark, to_count, {2.5: 2.5, math.nan: 0, -math.inf: 0, None: 0})


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map("".join),
        min_size=100,
        max_size=200,
    )
)
def test_parsing_matches_reference_implementation(spark, texts):
    cells_df = spark.createDataFrame(pa.table({"cell": texts}))
    converted = collect_rows(
        cells_df.select(to_id("cell"), to_day("cell"), to_count("cell"))
    )
    assert converted == [
        (by_hand.as_id(text), by_hand.parse_date(text), by_hand.as_count(text))
        for text in texts
    ]


def test_gap_pct_rounding_and_limit_breaches(spark):
    expected = {
        (200.0, 190.0): (5, False),
        (50.0, 60.0): (-20, True),
        (70.0, 63.0): (10, False),
        (320.0, 310.0): (3.12, False),
        (32.0, 29.0): (9.38, False),
        (100000.0, 100001.0): (0, False),
        (0.0, 40.0): (None, None),
        (40.0, None): (None, None),
    }
    input_df = spark.createDataFrame(list(expected), "base DOUBLE, other DOUBLE")
    result_df = input_df.select(
        gap_pct("base", "other", rounded=True), exceeds_limit("base", "other", 10)
    )
    gaps = dict(zip(expected, collect_rows(result_df)))
    assert gaps == expected
    assert math.copysign(1, gaps[100000.0, 100001.0][0]) == 1
