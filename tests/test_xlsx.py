"""Tests for XLSX cell parsing and workbook serialization."""

from __future__ import annotations

import io
import zipfile
from xml.etree import ElementTree

import pytest

from gapledger.publishing import xlsx_writer
from gapledger.sources.xlsx import read_sheets, read_values
from tests.support.workbooks import RawCell, build_corrupt_workbook, build_workbook

_SHARED_STRINGS = [
    "<t> plain </t>",
    "<r><t>Re</t></r><r><t>ndered</t></r><rPh><t>hint</t></rPh>",
    "<t/>",
    "<t>a_x000D_b</t>",
]


def _round_trip_cells(rows, **options):
    return read_sheets(
        build_workbook({"BuYeR": rows, "Notes": "<broken"}, **options), ["buyer"]
    )["buyer"]


@pytest.mark.parametrize(
    ("content", "attributes", "text"),
    [
        ("<v>0</v>", 't="s"', " plain "),
        ("<v>1</v>", 't="s"', "Rendered"),
        ("<v>2</v>", 't="s"', None),
        ("<v>3</v>", 't="s"', "a\rb"),
        ("<is><r><t> </t></r></is>", 't="inlineStr"', " "),
        ("<is><t>46031</t></is>", 't="inlineStr" s="1"', "46031"),
        ("<v>6.00000145E8</v>", "", "600000145"),
        ("<v>12.0</v>", 's="4"', "12"),
        ("<v>-0.0</v>", "", "0"),
        ("<v>12.50</v>", 't="n"', "12.50"),
        ("<v>46031</v>", 's="5"', "46031"),
        ("<v>46031</v>", 's="1"', "2026-01-09 00:00:00"),
        ("<v>46031.416666666664</v>", 's="2"', "2026-01-09 10:00:00"),
        ("<v>46031.999999</v>", 's="3"', "2026-01-10 00:00:00"),
        ("<v>1</v>", 's="1"', "1900-01-01 00:00:00"),
        ("<v>600000145</v>", 's="1"', "600000145"),
        ("<f>1+2</f><v>3</v>", "", "3"),
        ("<f>A9</f><v>007</v>", 't="str"', "007"),
        ("<f>A9</f>", "", None),
        ("<v>1</v>", 't="b"', "1"),
        ("<v>#N/A</v>", 't="e"', None),
    ],
)
def test_reads_cell_as_text(content, attributes, text):
    assert _round_trip_cells(
        [[RawCell(content, attributes)]], strings=_SHARED_STRINGS
    ) == ({1: {1: text}} if text else {})


def test_supports_1904_date_system():
    assert _round_trip_cells(
        [[RawCell("<v>44569.5</v>", 's="1"')]], from_1904=True
    ) == {1: {1: "2026-01-09 12:00:00"}}


def test_cell_position_uses_explicit_reference_or_next_index():
    rows_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>'
    assert _round_trip_cells(rows_xml) == {3: {28: "1", 29: "2"}, 4: {2: "3"}}


def test_read_sheets_returns_none_for_invalid_files():
    # These files are intentionally malformed.
    non_workbook_zip = io.BytesIO()
    with zipfile.ZipFile(non_workbook_zip, "w") as archive:
        archive.writestr("notes.txt", "no workbook")
    corrupt_workbooks = [
        build_workbook({"Buyer": [["a"]]})[:-30],
        build_workbook({"Buyer": "<row>"}),
        build_workbook({"Buyer": [[RawCell("<v>9</v>", 't="s"')]]}),
    ]
    for content in (
        None,
        b"",
        b"Creative ID,Studio ID\n",
        non_workbook_zip.getvalue(),
        *corrupt_workbooks,
    ):
        assert read_sheets(content, ["buyer"]) is None


@pytest.mark.parametrize(
    "compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_read_sheets_returns_none_when_decompression_fails(compression):
    assert read_sheets(
        build_workbook({"Buyer": [["a"]]}, compression=compression), ["buyer"]
    ) == {"buyer": {1: {1: "a"}}}
    assert read_sheets(build_corrupt_workbook(compression), ["buyer"]) is None


def test_serialized_cell_values_round_trip():
    row = [
        " 007 ",
        "<a & b>\r\n\0\uffff _x0041_ 😀",
        0.1 + 0.2,
        1e22,
        0.0,
        True,
        False,
        None,
        *map(float, range(30)),
    ]
    content = xlsx_writer.serialize_workbook(
        [("Sheet", iter([["header"] * len(row), row]))], comment=b"\n"
    )
    [(name, rows)] = [(name, dict(rows)) for name, rows in read_values(content)]
    assert (name, rows[2]) == (
        "Sheet",
        {
            column_index: cell
            for column_index, cell in enumerate(row, 1)
            if cell is not None
        },
    )


def test_writer_freezes_header_and_autofits_columns():
    content = xlsx_writer.serialize_workbook(
        [("Sheet", iter([["date", "Header", "IDs"], ["Grand Total", 12.0, "x" * 99]]))]
    )
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    sheet = parts["xl/worksheets/sheet1.xml"]
    assert [column.get("width") for column in sheet.iterfind("{*}cols/{*}col")] == [
        "14",
        "9",
        "60",
    ]
    assert (
        sheet.find(".//{*}pane").attrib.items()
        >= {"ySplit": "1", "state": "frozen"}.items()
    )
    assert {
        part.get("PartName")[1:]
        for part in parts["[Content_Types].xml"].iterfind("{*}Override")
    } < set(parts)


def test_writer_sanitizes_sheet_names_and_splits_sheets_at_row_limit(monkeypatch):
    monkeypatch.setattr(xlsx_writer, "MAX_ROW", 3)
    sheets = [
        (name, iter([["h"]]))
        for name in ("Group_a", "GROUP_A", "Group_a/b", "Group_a'", "x" * 40)
    ]
    content = xlsx_writer.serialize_workbook(
        [*sheets, ("Long", iter([["h"], [1.0], [2.0], [3.0]]))]
    )
    values_by_sheet = {
        name: [cells[1] for _, cells in rows] for name, rows in read_values(content)
    }
    assert list(values_by_sheet)[:5] == [
        "Group_a",
        "2 GROUP_A",
        "3 Group_a_b",
        "4 Group_a_",
        "x" * 31,
    ]
    assert (values_by_sheet["Long"], values_by_sheet["7 Long"]) == (
        ["h", 1, 2],
        ["h", 3],
    )
