"""Build .xlsx test files and read them back with a minimal parser tailored to them."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from html import escape, unescape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 to 3 are date formats. Styles 4 and 5 are numeric, though 5 has date format characters in its literals.
_STYLES = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
    <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;\\h"/></numFmts><cellXfs><xf numFmtId="0"/>
    <xf numFmtId="14"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="3"/><xf numFmtId="165"/></cellXfs>
    </styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """The raw XML content and attributes of a cell."""

    content: str
    attributes: str = ""


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    *,
    strings: Sequence[str] = (),
    from_1904: bool = False,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build an .xlsx file. Each sheet is given as rows of strings, numbers and `RawCell` values, or as raw XML."""
    parts = {
        f"worksheets/part{len(sheets) - index}.xml": rows
        for index, rows in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    targets = [("worksheet", part) for part in parts]
    targets += [("styles", "/xl/styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    files = {
        "_rels/.rels": _relations([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relations(targets),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>
                               <sheets>{sheets_xml}</sheets></workbook>""",
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in strings)}</sst>",
        **{
            f"xl/{part}": f"<worksheet {_MAIN_XMLNS}><sheetData>{_rows_xml(rows)}</sheetData></worksheet>"
            for part, rows in parts.items()
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_corrupt_workbook(compression: int) -> bytes:
    """Build a corrupt .xlsx file: the archive opens, but its first member fails to decompress."""
    content = bytearray(build_workbook({"Mapping": []}, compression=compression))
    content[45:90] = b"\xff" * 45
    return bytes(content)


def extract_cells(
    content: bytes | None, extra_sheets: Collection[str] = ()
) -> dict[str, dict[tuple[int, int], str]] | None:
    """Extract cell text by lowercase sheet name, row and column, using regexes instead of an XML parser."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            files = {name: archive.read(name).decode() for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None

    def extract_text(xml: str) -> str:
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", files.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in files["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes: str, xml: str) -> str:
        value = "".join(re.findall(r"<v>([^<]*)</v>", xml))
        if not value or 't="e"' in attributes:
            return extract_text(xml)
        if 't="s"' in attributes:
            return shared_strings[int(value)]
        if re.search(r' s="[123]"', attributes):
            return str(epoch + timedelta(seconds=round(float(value) * 86400)))
        return f"{float(value):.0f}" if float(value) % 1 == 0 else value

    targets = dict(
        re.findall(
            r'Id="([^"]*)"[^>]*Target="([^"]*)"', files["xl/_rels/workbook.xml.rels"]
        )
    )
    return {
        name.lower(): {
            (int(row), ord(column) - 64): text
            for column, row, attributes, xml in re.findall(
                r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>',
                files["xl/" + targets[rel_id]],
                re.S,
            )
            if (text := parse_cell(attributes, xml))
        }
        for name, rel_id in re.findall(
            r'<sheet name="([^"]*)"[^>]*r:id="([^"]*)"', files["xl/workbook.xml"]
        )
        if name.lower() in ("mapping", "buyer", "server", "studio", *extra_sheets)
    }


def _relations(targets: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def _rows_xml(rows: Sequence[Sequence] | str) -> str:
    def render_cell(address: str, cell: object) -> str:
        if isinstance(cell, str):
            cell = RawCell(f"<is><t>{escape(cell)}</t></is>", 't="inlineStr"')
        elif not isinstance(cell, RawCell):
            cell = RawCell(f"<v>{cell}</v>")
        return f'<c r="{address}" {cell.attributes}>{cell.content}</c>'

    if isinstance(rows, str):
        return rows
    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(65 + index)}{row_number}", cell)
            for index, cell in enumerate(row)
            if cell is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
        if row
    )
