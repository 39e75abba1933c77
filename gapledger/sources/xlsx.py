"""Parse .xlsx files into rows of cell text. This runs inside Spark tasks, one file at a time.

Spark has no built-in reader for the format. This module only extracts cell values; headers and values are
interpreted by Spark expressions in `workbooks`.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Callable, Collection, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from typing import TypeVar
from xml.etree import ElementTree

Row = tuple[int, dict[int, str | float]]
Sheet = TypeVar("Sheet")

# Worksheet size limits, built-in date and time format IDs, and literal sections of a number format code.
MAX_ROW, _MAX_COLUMN = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2}|FFF[EF])_")

# Sheet XML up to this size is parsed in memory, which is faster. Larger sheets are streamed row by row.
_SMALL_SHEET_BYTES = 1 << 20


def read_sheets(
    content: bytes | None,
    sheet_names: Collection[str],
    collect_rows: Callable[[Iterator[Row]], Sheet] = dict,
    rename: Callable[[list[str]], list[str]] = list,
) -> dict[str, Sheet] | None:
    """Return the result of `collect_rows` for each requested sheet by name, or None if the file is unreadable.

    Names are lowercased and then passed through `rename`. Each row is a row number and its non-empty cells by column.
    Corruption can surface in the last row, so all rows are read before returning. Decompressors and parsers each
    raise their own exception types, so any exception other than `MemoryError` is treated as a corrupt file.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            reader = _WorkbookReader(archive)
            parts = zip(
                rename([name.lower() for name in reader.sheets]), reader.sheets.values()
            )
            return {
                name: collect_rows(reader.rows(part, reader.text))
                for name, part in parts
                if name in sheet_names
            }
    except MemoryError:
        raise
    except Exception:
        return None


def read_values(content: bytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield all sheets of a valid file in order, with numbers and booleans as floats and other cells as text."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        reader = _WorkbookReader(archive)
        for name, part in reader.sheets.items():
            yield name, reader.rows(part, reader.value)


class _WorkbookReader:
    """Reader for an open .xlsx archive that resolves shared strings and date styles."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook_part = {rel_type: part for _, rel_type, part in self._relations("")}[
            "officeDocument"
        ]
        relationships = list(self._relations(workbook_part))
        parts_by_id = {rel_id: part for rel_id, _, part in relationships}
        archive_members = set(archive.namelist())
        parts_by_type = {
            rel_type: part
            for _, rel_type, part in relationships
            if part in archive_members
        }
        workbook = self._tree(workbook_part)

        self.sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets[attributes["name"]] = parts_by_id[attributes["id"]]
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self._strings = [
            _extract_rich_text(item)
            for item in self._tree(parts_by_type.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._tree(parts_by_type.get("styles")))

    def rows(
        self,
        part: str,
        parse_cell: Callable[[ElementTree.Element, str], str | float | None],
    ) -> Iterator[Row]:
        """Yield a sheet's non-empty rows. A row or cell without an explicit position follows the previous one."""
        row_num = 0
        for row in self._row_elements(part):
            namespace = row.tag.removesuffix("row")
            row_num = int(row.get("r", row_num + 1))
            col_num = 0
            cells = {}
            max_column = _MAX_COLUMN if 0 < row_num <= MAX_ROW else 0
            for cell in row.findall(namespace + "c"):
                col_num = (
                    _column_number(cell.get("r", "").rstrip("0123456789"))
                    or col_num + 1
                )
                if not 0 < col_num <= max_column:
                    raise ValueError("a cell lies outside the sheet")
                if (value := parse_cell(cell, namespace)) is not None and value != "":
                    cells[col_num] = value
            if cells:
                yield row_num, cells

    def value(self, cell: ElementTree.Element, namespace: str) -> str | float | None:
        raw_value = cell.findtext(namespace + "v")
        return (
            float(raw_value)
            if raw_value and cell.get("t", "n") in ("n", "b")
            else self.text(cell, namespace)
        )

    def text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type != "n":
            return raw_value
        is_date = int(cell.get("s", 0)) in self._date_styles
        return (
            is_date and _format_serial_date(raw_value, self._from_1904)
        ) or _format_number(raw_value)

    def _row_elements(self, part: str) -> Iterator[ElementTree.Element]:
        if self._archive.getinfo(part).file_size <= _SMALL_SHEET_BYTES:
            sheet = self._tree(part)
            yield from sheet.iter(sheet.tag[: sheet.tag.find("}") + 1] + "row")
            return
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith("}row") or element.tag == "row":
                    yield element
                    element.clear()

    def _tree(self, part: str | None) -> ElementTree.Element:
        return (
            ElementTree.fromstring(self._archive.read(part))
            if part
            else ElementTree.Element("absent")
        )

    def _relations(self, part: str) -> Iterator[tuple[str, str, str]]:
        directory, name = posixpath.split(part)
        for relationship in self._tree(
            posixpath.join(directory, "_rels", f"{name}.rels")
        ):
            target = posixpath.normpath(
                posixpath.join(directory, relationship.attrib["Target"])
            ).lstrip("/")
            yield relationship.attrib["Id"], relationship.attrib["Type"].rpartition(
                "/"
            )[2], target


@lru_cache(maxsize=_MAX_COLUMN)
def _column_number(letters: str) -> int:
    col_num = 0
    for letter in letters.upper():
        col_num = col_num * 26 + ord(letter) - ord("A") + 1
    return col_num


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Extract plain text or concatenate rich text runs, ignoring phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        namespace = item.tag[: item.tag.find("}") + 1]
        text = "".join(
            run.findtext(namespace + "t", "")
            for run in (item, *item.findall(namespace + "r"))
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = not set(
            format_code.lower()
        ).isdisjoint("dmyhs")
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


@lru_cache(maxsize=4096)
def _format_serial_date(stored: str, from_1904: bool) -> str | None:
    """Format an Excel serial date, or return None if invalid. The 1900 date system treats 1900 as a leap year."""
    try:
        days = float(stored)
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        return (epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return None


def _format_number(stored: str) -> str:
    if stored.isdigit() and stored[0] != "0":
        return stored
    try:
        return str(round(Decimal(stored))) if float(stored).is_integer() else stored
    except (ArithmeticError, ValueError):
        return stored
