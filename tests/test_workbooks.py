from __future__ import annotations

import sys
from datetime import date, datetime
from types import SimpleNamespace
from zipfile import ZipFile

import pyarrow as pa

from tests.support import assert_same_rows, values
from tests.workbook_files import ERROR, RawCell, write_workbook
from tillstar.sources import workbooks, xlsx
from tillstar.sources.datasets import read_dataset

DAY = date(2024, 2, 29)

# Synthetic .xls file: the legacy format's magic bytes followed by zero padding.
FAKE_LEGACY_FILE = b"\xd0\xcf\x11\xe0" + bytes(100)


def test_columns_match_by_header_and_type_mismatches_are_null(spark, tmp_path):
    orders = [
        [None, "Quantity", "SUB-CATEGORY", "Order Date", "Comment", "Sales", "Sales"],
        [0, 3, " Bulbs & <Co> ", DAY, "ignored", 1.5, 99],
        [None, None, ""],
        [1, 2.5, 7, "soon", None, "n/a"],
        [None, ERROR],
        [None, 1e30, None, RawCell('s="2"><v>45351.99</v>')],
        [None, None, None, RawCell('s="1"><v>1e12</v>')],
    ]
    write_workbook(tmp_path / "a b.xlsx", {"Notes": [["Sales"], [1]], "Orders": orders})
    df = workbooks.read_columns(spark, str(tmp_path), "Orders").rows
    actual = values(
        df, "sheet_row", "quantity", "sub_category", "order_date", "sales", "city"
    )
    expected = [
        (2, 3, " Bulbs & <Co> ", DAY, 1.5, None),
        (4, None, None, None, None, None),
        (5, None, None, None, None, None),
        (6, None, None, DAY, None, None),
        (7, None, None, None, None, None),
    ]
    assert_same_rows(actual, expected)
    assert set(values(df, "file_name")) == {"a b.xlsx"}


def test_reports_unreadable_files_and_missing_sheets(spark, tmp_path):
    input_dir = tmp_path / "in"
    write_workbook(input_dir / "good.xlsx", {"Orders": [["Sales"], [1], [2]]})
    write_workbook(input_dir / "other.xlsx", {"orders": [["Sales"], [1]]})
    # These files are deliberately corrupt or synthetic.
    (input_dir / "cut.xlsx").write_bytes((input_dir / "good.xlsx").read_bytes()[:300])
    (input_dir / "empty.xlsx").touch()
    (input_dir / "old.xls").write_bytes(FAKE_LEGACY_FILE)
    with ZipFile(input_dir / "good.xlsx") as src, ZipFile(
        input_dir / "torn.xlsx", "w"
    ) as dst:
        for part in src.namelist():
            dst.writestr(part, src.read(part)[: -30 if "worksheets" in part else None])
    result = workbooks.read_columns(spark, str(input_dir), "Orders")
    problems = {
        row.file_name: row for row in result.report_problems(str(tmp_path)).collect()
    }
    assert values(result.rows, "file_name") == ["good.xlsx"] * 2
    assert {name: row.problem for name, row in problems.items()} == {
        "other.xlsx": "missing_sheet",
        **dict.fromkeys(
            ["cut.xlsx", "empty.xlsx", "old.xls", "torn.xlsx"], "unreadable"
        ),
    }


def test_reads_hidden_and_nested_workbooks(spark, tmp_path):
    for name in ("a.xlsx", "_b.xlsx", "sub/.deep/c.xlsx"):
        write_workbook(tmp_path / name, {"Orders": [["Sales"], [1]]})
    (tmp_path / "_SUCCESS").touch()
    result = workbooks.read_columns(spark, str(tmp_path), "Orders")
    assert sorted(values(result.rows, "file_name")) == ["_b.xlsx", "a.xlsx", "c.xlsx"]
    assert result.problems.isEmpty()


def test_bit_flip_corruption_does_not_fail_the_job(spark, tmp_path):
    write_workbook(tmp_path / "good.xlsx", {"Orders": [["Sales"], [1], [2]]})
    data = (tmp_path / "good.xlsx").read_bytes()
    # Corrupt deliberately: flip one bit of every byte, and every bit of the ZIP central directory.
    directory_offset = data.index(b"PK\x01\x02")
    flips = [(i, i % 8) for i in range(directory_offset)]
    flips += [(i, bit) for i in range(directory_offset, len(data)) for bit in range(8)]
    corrupted = [
        data[:i] + bytes([data[i] ^ 1 << bit]) + data[i + 1 :] for i, bit in flips
    ]
    batch = pa.record_batch(
        {"file_name": list(range(len(corrupted))), "content": corrupted}
    )
    schema = pa.schema({"file_name": pa.int64(), "detail": pa.string()})
    decoded = pa.Table.from_batches(
        xlsx.decode_files(iter([batch]), "Orders", [], schema)
    )
    problems = decoded.drop_null().to_pylist()
    index_by_error = {
        row["detail"].partition("(")[0]: row["file_name"] for row in problems
    }
    assert len(index_by_error) >= 3
    for index in index_by_error.values():
        (tmp_path / f"{index}.xlsx").write_bytes(corrupted[index])
    for reader in (workbooks.read_columns, workbooks.read_cells):
        result = reader(spark, str(tmp_path), "Orders")
        assert values(result.rows, "file_name") == ["good.xlsx"] * 2
        assert result.problems.count() == len(index_by_error)


def test_reads_cells_from_sheet_selected_by_index(spark, tmp_path):
    rich_text = (
        "<si><r><t>bold </t></r><r><t>plain</t></r><rPh><t>reading</t></rPh></si>"
    )
    cells = [
        RawCell('t="s"><v>0</v>'),
        DAY,
        RawCell('s="3"><v>4</v>'),
        ERROR,
        RawCell('t="b"><v>1</v>'),
        RawCell('t="str"><f>A2</f><v>result</v>'),
        RawCell('t="d"><v>2024-02-29T10:00:00Z</v>'),
        *[None] * 20,
        "far",
    ]
    sheets = {"First": [["x"], [1]], "Second": [["Text ", None, 2024], cells]}
    write_workbook(tmp_path / "a.xlsx", sheets, shared_strings=rich_text)
    expected = [
        (1, "Text ", "bold plain", None, None),
        (2, "Unnamed: 1", None, None, DAY),
        (3, "2024", None, 4.0, None),
        (5, "Unnamed: 4", "TRUE", None, None),
        (6, "Unnamed: 5", "result", None, None),
        (7, "Unnamed: 6", None, None, DAY),
        (28, "Unnamed: 27", "far", None, None),
    ]
    actual = workbooks.read_cells(spark, str(tmp_path), sheet=1).rows.collect()
    assert_same_rows(actual, [("a.xlsx", "Second", 2, *cell) for cell in expected])


def test_supports_1904_date_system(spark, tmp_path):
    sheets = {"Orders": [["Order Date"], [RawCell('s="1"><v>1</v>')]]}
    write_workbook(tmp_path / "a.xlsx", sheets, properties='<workbookPr date1904="1"/>')
    df = workbooks.read_columns(spark, str(tmp_path), 0).rows
    assert values(df, "order_date") == [date(1904, 1, 2)]


def test_read_dataset_unions_workbooks_by_header_and_infers_types(spark, tmp_path):
    first_rows = [[None, "Day", "Units", "Mixed"], [0, DAY, 1, "x"], [1, None, None, 5]]
    second_rows = [[None, "Mixed", "Day"], [0, 2.5, RawCell('s="2"><v>45351.25</v>')]]
    write_workbook(tmp_path / "a.xlsx", {"Orders": first_rows})
    write_workbook(tmp_path / "b.xlsx", {"Orders": second_rows})
    df = read_dataset(spark, str(tmp_path))
    assert df.dtypes == [
        ("Unnamed: 0", "bigint"),
        ("Day", "timestamp_ntz"),
        ("Mixed", "string"),
        ("Units", "double"),
    ]
    expected = [
        (0, datetime(2024, 2, 29), "x", 1.0),
        (1, None, "5", None),
        (0, datetime(2024, 2, 29, 6), "2.5", None),
    ]
    assert_same_rows(df.collect(), expected)


def decode_legacy_file(**fields: pa.DataType) -> list[dict]:
    batch = pa.record_batch({"file_name": ["old.xls"], "content": [FAKE_LEGACY_FILE]})
    columns = ["city", "order_date", "sales"]
    return next(
        xlsx.decode_files(iter([batch]), "Orders", columns, pa.schema(fields))
    ).to_pylist()


def test_xls_file_reports_missing_xlrd_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "xlrd", None)
    assert "needs xlrd" in decode_legacy_file(detail=pa.string())[0]["detail"]


def test_xls_file_is_decoded_with_xlrd_when_installed(monkeypatch):
    # Stub xlrd with a workbook that uses the 1904 date system.
    cell_types = {"TEXT": 1, "NUMBER": 2, "DATE": 3, "BOOLEAN": 4, "ERROR": 5}
    rows = [
        [(1, "Sales"), (1, "Order Date"), (1, "City")],
        [(0, "")],
        [(5, 42), (3, 1), (1, "A")],
    ]
    cells = [
        [SimpleNamespace(ctype=ctype, value=value) for ctype, value in row]
        for row in rows
    ]
    workbook = SimpleNamespace(
        datemode=1,
        sheet_names=lambda: ["Orders"],
        sheet_by_name=lambda _: SimpleNamespace(get_rows=lambda: cells),
    )
    constants = {f"XL_CELL_{name}": ctype for name, ctype in cell_types.items()}
    xlrd_stub = SimpleNamespace(
        open_workbook=lambda file_contents: workbook, **constants
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    actual = decode_legacy_file(
        texts=pa.list_(pa.string()), numbers=pa.list_(pa.float64())
    )
    assert actual == [{"texts": ["A", None, None], "numbers": [None, 1463.0, None]}]
