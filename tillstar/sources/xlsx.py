"""Parse one sheet of an ``.xlsx`` file into raw cells. Type casting is left to Spark.

Legacy ``.xls`` files require the optional ``xlrd`` package. This module is pickled by value and
shipped to the executors, so it must not import the rest of the library.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa

# IDs of Excel's built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_EXCEL_EPOCH = datetime(1899, 12, 30)
_DAYS_TO_1904 = 1462
MAX_COLUMNS = 16_384
_LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"

# A cell is (text, number, whether the number is formatted as a date). Error cells have no value.
Cell = tuple[str | None, float | None, bool]
_EMPTY_CELL: Cell = (None, None, False)


def decode_files(
    file_batches: Iterator[pa.RecordBatch],
    sheet: str | int,
    columns: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode each ``(file_name, content)`` record into sheet rows, or one error row on failure.

    Each row holds the cells of ``columns``, or all its cells and headers if ``columns`` is empty.
    """
    for batch in file_batches:
        for file_name, content in zip(
            batch["file_name"], batch["content"], strict=True
        ):
            metadata = {"file_name": file_name.as_py()}
            try:
                rows = [
                    metadata | row
                    for row in _iter_sheet_rows(content.as_py(), sheet, columns)
                ]
                decoded_batch = pa.RecordBatch.from_pylist(rows, schema)
            except MemoryError:
                raise
            except Exception as error:
                # The bytes are already in memory, so the cause is a bad file, not an I/O failure.
                error_row = metadata | {"problem": "unreadable", "detail": repr(error)}
                decoded_batch = pa.RecordBatch.from_pylist([error_row], schema)
            yield decoded_batch


def _iter_sheet_rows(
    content: bytes, sheet: str | int, columns: Sequence[str]
) -> Iterator[dict]:
    workbook = (
        _LegacyWorkbook(content)
        if content.startswith(_LEGACY_SIGNATURE)
        else _Workbook(content)
    )
    sheet_names = list(workbook.sheets)
    if sheet not in (
        range(len(sheet_names)) if isinstance(sheet, int) else sheet_names
    ):
        yield {
            "problem": "missing_sheet",
            "detail": f"It has the sheets {sheet_names}.",
        }
        return
    sheet_name = sheet_names[sheet] if isinstance(sheet, int) else sheet
    headers: dict[int, str | None] = {}
    positions = [0] * len(columns)
    for row_no, cells in workbook.rows(sheet_name):
        if row_no == 1:
            headers = {
                pos: text if n is None else f"{n:.15g}"
                for pos, (text, n, _) in cells.items()
            }
            header_positions = {
                _normalize_header(headers[pos] or ""): pos
                for pos in sorted(headers, reverse=True)
            }
            positions = [header_positions.get(name, 0) for name in columns]
        elif cells:
            values = zip(
                *(cells.get(pos, _EMPTY_CELL) for pos in positions or cells),
                strict=True,
            )
            row = dict(zip(("texts", "numbers", "date_flags"), values, strict=True))
            if not columns:
                row |= {
                    "column_nos": list(cells),
                    "headers": list(map(headers.get, cells)),
                }
            yield row | {"sheet_name": sheet_name, "sheet_row": row_no}


def _normalize_header(header: str) -> str:
    return header.lower().replace(" ", "_").replace("-", "_")


class _Workbook:
    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._xml("xl/workbook.xml")
        self.ns = workbook.tag.removesuffix("workbook")
        parts = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                part
            )
        self.sheets = {
            sheet.attrib["name"]: parts[value]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        shared_strings = (
            self._xml(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self.strings = [self._text(item) for item in shared_strings]
        self.date_styles = (
            _find_date_styles(self._xml(parts["styles"]))
            if "styles" in parts
            else set()
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self.date_shift = _DAYS_TO_1904 if uses_1904_epoch else 0

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its non-empty cells, keyed by column number."""
        row_tag = self.ns + "row"
        cell_tag = self.ns + "c"
        row_no = 0
        for _, row in ElementTree.iterparse(self.archive.open(self.sheets[sheet_name])):
            if row.tag != row_tag:
                continue
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = {}
            for element in row.findall(cell_tag):
                column_no = _column_number(element.get("r", "")) or column_no + 1
                if cell := self._cell(element):
                    cells[column_no] = cell
            row.clear()
            yield row_no, cells

    def _cell(self, element: ElementTree.Element) -> Cell | None:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            value = "".join(map(self._text, element.findall(self.ns + "is")))
        elif (value := element.findtext(self.ns + "v")) and cell_type == "s":
            value = self.strings[int(value)]
        if not value:
            return None
        if cell_type == "n":
            is_date = int(element.get("s", 0)) in self.date_styles
            return None, float(value) + (self.date_shift if is_date else 0), is_date
        if cell_type == "d":
            timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
            return None, (timestamp - _EXCEL_EPOCH) / timedelta(days=1), True
        if cell_type == "b":
            value = "TRUE" if value == "1" else "FALSE"
        return _EMPTY_CELL if cell_type == "e" else (value, None, False)

    def _text(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(self.ns + "r")]
        return "".join(run.findtext(self.ns + "t", "") for run in runs)

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))


class _LegacyWorkbook:
    def __init__(self, content: bytes) -> None:
        try:
            import xlrd
        except ImportError:
            raise ValueError(
                "Reading a legacy .xls file needs xlrd on the executors."
            ) from None
        self.book = xlrd.open_workbook(file_contents=content)
        self.sheets = self.book.sheet_names()
        date_shift = _DAYS_TO_1904 if self.book.datemode else 0
        self.as_cell = {
            xlrd.XL_CELL_TEXT: lambda value: (value, None, False),
            xlrd.XL_CELL_NUMBER: lambda value: (None, value, False),
            xlrd.XL_CELL_DATE: lambda value: (None, value + date_shift, True),
            xlrd.XL_CELL_BOOLEAN: lambda value: (
                "TRUE" if value else "FALSE",
                None,
                False,
            ),
            xlrd.XL_CELL_ERROR: lambda _: _EMPTY_CELL,
        }

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        for row_no, row in enumerate(self.book.sheet_by_name(sheet_name).get_rows(), 1):
            non_empty_cells = (
                (pos, cell) for pos, cell in enumerate(row, 1) if cell.value != ""
            )
            yield row_no, {
                pos: self.as_cell[cell.ctype](cell.value)
                for pos, cell in non_empty_cells
            }


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in code for letter in "dmyhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= MAX_COLUMNS:
        raise ValueError(f"There is no cell {address}.")
    return number
