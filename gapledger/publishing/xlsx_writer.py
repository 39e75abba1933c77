"""Serialize formatted rows to an .xlsx file. Runs inside Spark tasks and buffers one sheet's rows at a time."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import islice
from xml.sax.saxutils import escape, quoteattr

from gapledger.sources.xlsx import MAX_ROW

Cell = str | float | bool | None

_MAX_NAME, _MAX_WIDTH, _PADDING = 31, 60, 3
_INVALID_SHEET_NAME_PATTERN = re.compile(r"[\x00-\x1f\ufffe\uffff\[\]:*?/\\]|'\Z")
# Matches characters that XML cannot preserve, and underscores that would be parsed as starting an escape sequence.
_TEXT_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_FROZEN_HEADER_XML = (
    '<sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>'
)
# Style 0 is the default; style 1 is bold and used for headers.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts><fills count="2">'
    '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf xfId="0"/><xf fontId="1" xfId="0" applyFont="1"/></cellXfs></styleSheet>'
)


def serialize_workbook(
    sheets: Iterable[tuple[str, Iterator[Sequence[Cell]]]], comment: bytes = b""
) -> bytes:
    """Serialize (sheet name, rows) pairs to .xlsx bytes. The first row of each sheet is its header.

    Invalid or duplicate names are sanitized and prefixed with the sheet number. Rows beyond the format's limit
    overflow into additional sheets. Text is never truncated, though some applications reject cells over 32,767 characters.
    """
    buffer = io.BytesIO()
    sheet_names = []
    used_names = set()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.comment = comment
        for requested_name, rows in sheets:
            for page in _paginate_rows(rows):
                sheet_names.append(_resolve_sheet_name(requested_name, used_names))
                used_names.add(sheet_names[-1].lower())
                with io.TextIOWrapper(
                    archive.open(f"xl/worksheets/sheet{len(sheet_names)}.xml", "w"),
                    "utf-8",
                ) as part:
                    part.writelines(_render_sheet_xml(page))
        for part_name, xml in _build_package_parts(sheet_names).items():
            archive.writestr(part_name, _XML_DECLARATION + xml)
    return buffer.getvalue()


def _paginate_rows(rows: Iterator[Sequence[Cell]]) -> Iterator[list[Sequence[Cell]]]:
    headers = next(rows)
    yield [headers, *islice(rows, MAX_ROW - 1)]
    while page := list(islice(rows, MAX_ROW - 1)):
        yield [headers, *page]


def _resolve_sheet_name(requested_name: str, used_names: set[str]) -> str:
    """Return a valid sheet name. Fallbacks start with a digit, so they can only collide with later names that do too."""
    name = requested_name[:_MAX_NAME]
    if (
        not _INVALID_SHEET_NAME_PATTERN.search(name)
        and name.lower() not in used_names
        and len(name.encode("utf-16-le")) <= 2 * _MAX_NAME
    ):
        return name
    return re.sub(r"[^\w ]|[^\x00-\uffff]", "_", f"{len(used_names) + 1} {name}")[
        :_MAX_NAME
    ]


def _render_sheet_xml(rows: list[Sequence[Cell]]) -> Iterator[str]:
    tag_prefixes = [
        f'<c r="{_column_letters(col_num)}' for col_num in range(1, len(rows[0]) + 1)
    ]
    display_rows = [
        [
            (
                str(cell).removesuffix(".0")
                if isinstance(cell, float)
                else "" if cell is None else str(cell)
            )
            for cell in row
        ]
        for row in rows
    ]
    widths = (
        min(max(map(len, column)) + _PADDING, _MAX_WIDTH)
        for column in zip(*display_rows)
    )
    columns = (
        f'<col min="{col_num}" max="{col_num}" width="{width}" customWidth="1"/>'
        for col_num, width in enumerate(widths, 1)
    )
    yield f"{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}>{_FROZEN_HEADER_XML}<cols>{''.join(columns)}</cols><sheetData>"
    for row_num, (row, texts) in enumerate(zip(rows, display_rows), 1):
        tag_suffix = '1" s="1"' if row_num == 1 else f'{row_num}"'
        cells = [
            (
                f"{tag_prefix}{tag_suffix}><v>{text}</v></c>"
                if isinstance(cell, float) and math.isfinite(cell)
                else f"{tag_prefix}{tag_suffix}{_render_cell_content(cell)}</c>"
            )
            for tag_prefix, cell, text in zip(tag_prefixes, row, texts)
            if cell is not None
        ]
        yield f'<row r="{row_num}">{"".join(cells)}</row>'
    yield "</sheetData></worksheet>"


@lru_cache(maxsize=256, typed=True)
def _render_cell_content(cell: Cell) -> str:
    """Render a cell's type attribute, the closing bracket of its start tag, and its value."""
    if isinstance(cell, str):
        text = escape(
            _TEXT_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", cell)
        )
        return f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is>'
    if isinstance(cell, bool):
        return f' t="b"><v>{cell:d}</v>'
    return f"><v>{cell}</v>" if math.isfinite(cell) else ' t="e"><v>#NUM!</v>'


@cache
def _column_letters(number: int) -> str:
    return (
        _column_letters((number - 1) // 26) + chr(ord("A") + (number - 1) % 26)
        if number
        else ""
    )


def _build_package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the OOXML content types, relationships, workbook and styles parts, keyed by archive path."""
    parts = [
        ("worksheet", f"worksheets/sheet{sheet_num}.xml")
        for sheet_num in range(1, len(sheet_names) + 1)
    ]
    parts.append(("styles", "styles.xml"))
    sheets = (
        f'<sheet name={quoteattr(name)} sheetId="{sheet_num}" r:id="rId{sheet_num}"/>'
        for sheet_num, name in enumerate(sheet_names, 1)
    )
    mime_prefix = "application/vnd.openxmlformats"
    overrides = (
        f'<Override PartName="/xl/{part}" ContentType="{mime_prefix}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part_type, part in [("sheet.main", "workbook.xml"), *parts]
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{mime_prefix}-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{"".join(overrides)}</Types>',
        "_rels/.rels": _relations([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relations(parts),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><bookViews><workbookView/></bookViews>'
        f"<sheets>{''.join(sheets)}</sheets></workbook>",
        "xl/styles.xml": _STYLES_XML,
    }


def _relations(targets: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{"".join(entries)}</Relationships>'
