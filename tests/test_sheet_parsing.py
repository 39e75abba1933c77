"""Tests that in-memory parsing of small sheets and streaming parsing of large sheets yield the same cells."""

from __future__ import annotations

from unittest.mock import patch
from xml.etree import ElementTree

from gapledger.sources import xlsx
from tests.support.workbooks import RawCell, build_workbook


def test_only_large_sheets_use_streaming_parser():
    row = [
        RawCell("<v>46031</v>", 's="1"'),
        RawCell("<is><t>a_x000D_b</t></is>", 't="inlineStr"'),
    ]
    for n_rows, expected_calls in ((3, 0), (15_000, 1)):
        with patch.object(
            ElementTree, "iterparse", wraps=ElementTree.iterparse
        ) as iterparse_spy:
            sheets = xlsx.read_sheets(
                build_workbook({"Buyer": [row] * n_rows}), ["buyer"]
            )
        assert sheets == {
            "buyer": dict.fromkeys(
                range(1, n_rows + 1), {1: "2026-01-09 00:00:00", 2: "a\rb"}
            )
        }
        assert iterparse_spy.call_count == expected_calls
