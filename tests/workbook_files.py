"""Writes minimal ``.xlsx`` files for the tests."""

from __future__ import annotations

import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date, style 2 a custom date and style 3 a number with a unit.
_STYLES = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML for a cell's attributes and content, between its reference and its closing tag."""


ERROR = RawCell('t="e"><v>#N/A</v>')


def write_workbook(
    path: Path,
    sheets: Mapping[str, Sequence[Sequence]],
    shared_strings: str = "",
    properties: str = "",
) -> None:
    """Write a workbook whose cells are strings, numbers, dates, ``None`` or ``RawCell`` values.

    Worksheet parts are numbered in reverse tab order to simulate reordered tabs.
    """
    numbered = list(zip(range(len(sheets), 0, -1), sheets, strict=True))
    tabs_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>' for n, name in numbered
    )
    rels = [(f"r{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml") for n, _ in numbered]
    rels += [("s", "styles", "styles.xml"), ("t", "sharedStrings", "sharedStrings.xml")]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{tabs_xml}</sheets></workbook>'
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/styles.xml", _STYLES)
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>"
        )
        for n, name in numbered:
            rows_xml = "".join(
                _row(row_no, cells) for row_no, cells in enumerate(sheets[name], 1)
            )
            sheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{n}.xml", sheet_xml)


def _row(row_no: int, cells: Sequence) -> str:
    cells_xml = "".join(
        f'<c r="{"A" * (index // 26)}{chr(ord("A") + index % 26)}{row_no}" {_cell(value)}</c>'
        for index, value in enumerate(cells)
        if value is not None
    )
    return f'<row r="{row_no}">{cells_xml}</row>'


def _cell(value: object) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    return f"><v>{value}</v>"
