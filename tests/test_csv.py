"""Tests for CSV ingestion. The records are synthetic, and most are intentionally malformed."""

from __future__ import annotations

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    csv_record,
    frame,
    line,
    values,
    write_extract,
)
from tillstar.schema import LINE_COLUMNS
from tillstar.session import setting
from tillstar.sources import extracts
from tillstar.sources.datasets import read_dataset
from tillstar.sources.inferred_csv import (
    infer_column_types,
    parse_typed_cells,
    find_rejected_lines,
)
from tillstar.sources.lines import read_lines
from tillstar.sources.listing import list_files


def parse(spark, field_overrides, record_format=extracts.STAGING_FORMAT):
    """Build and parse one CSV record per dict of raw field overrides, preserving order."""
    records = [csv_record(line(1), **overrides) for overrides in field_overrides]
    lines = [{"line_no": n, "line_text": text} for n, text in enumerate(records)]
    parsed = extracts.parse_lines(frame(spark, "extract_lines", lines), record_format)
    return parsed.orderBy("line_no").collect()


def test_parses_valid_fields(spark):
    cases = [
        ("product_name", '"x ""y"", z"', 'x "y", z'),
        ("product_name", '"ends in \\"', "ends in \\"),
        ("product_name", '""""', '"'),
        ("product_name", "  ", "  "),
        ("segment", "😀" * 30, "😀" * 30),
        ("postal_code", "00501", "00501"),
        ("order_date", "2/29/2024", date(2024, 2, 29)),
        ("order_date", '"2024-02-09"', date(2024, 2, 9)),
        ("profit", "-0.00005", Decimal("-0.0001")),
        ("profit", "0." + "3" * 60, Decimal("0.3333")),
        ("discount", "0.125", Decimal("0.13")),
        ("quantity", "-007", -7),
    ]
    parsed = parse(spark, [{name: raw} for name, raw, _ in cases])
    for row, (name, _, expected) in zip(parsed, cases, strict=True):
        assert (row.reason, row[name]) == (None, expected)


def test_reports_most_severe_error_and_its_leftmost_column(spark):
    cases = [
        ({"city": 'a"b'}, "malformed", None),
        ({"city": '"a" '}, "malformed", None),
        ({"city": "a,b", "row_id": ""}, "malformed", None),
        ({"profit": '"cut off'}, "malformed", None),
        ({"row_id": "x", "state": '""', "profit": ""}, "missing_value", "state"),
        ({"order_id": "x" * 21, "sales": "1e3", "profit": "?"}, "bad_value", "sales"),
        ({"ship_date": "2/30/2024"}, "bad_value", "ship_date"),
        ({"ship_date": "0000-01-01"}, "bad_value", "ship_date"),
        ({"sales": "999999.99995"}, "bad_value", "sales"),
        ({"quantity": "2.0"}, "bad_value", "quantity"),
        ({"city": "x" * 51, "region": "x" * 21}, "too_long", "city"),
        ({"product_name": '"' + 'a"",' * 200_000 + '"'}, "too_long", "product_name"),
    ]
    parsed = parse(spark, [overrides for overrides, *_ in cases])
    assert [[row.reason, row.column_name] for row in parsed] == [
        error for _, *error in cases
    ]


def test_analyst_format_allows_nulls_but_rejects_invalid_values(spark):
    fields = {"city": "x" * 99, "sales": "", "state": '""', "ship_date": ""}
    valid, invalid = parse(
        spark, [fields, {"postal_code": "A1"}], extracts.ANALYST_FORMAT
    )
    assert (valid.reason, valid.sales, valid.state, valid.postal_code) == (
        None,
        None,
        None,
        1234.0,
    )
    assert (invalid.reason, invalid.column_name) == ("bad_value", "postal_code")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long a+b%20.csv": ["", *(f"line {n} " + "é" * (n % 90) for n in range(3000))],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    files["packed.csv.gz"] = ["a", "b"]
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        actual = values(
            read_lines(spark, str(tmp_path)), "file_name", "line_no", "line_text"
        )
    expected = [
        (name, *numbered) for name in files for numbered in enumerate(files[name], 1)
    ]
    assert_same_rows(actual, expected)


def test_staging_round_trips_valid_records_and_rejects_malformed_lines(spark, tmp_path):
    lines = generate_edge_case_tables(seed=2)["staging_lines"]
    write_extract(
        tmp_path / "in" / "a.csv", *lines[:5], '7,"never closed', "", *lines[5:]
    )
    staged = extracts.stage_extracts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [[row[name] for name in LINE_COLUMNS] for row in lines]
    assert_same_rows(values(staged.lines, *LINE_COLUMNS), expected)
    assert_same_rows(
        staged.rejects.collect(), [("a.csv", 7, "malformed", None, '7,"never closed')]
    )


def test_strict_staging_fails_before_writing_output(spark, tmp_path):
    write_extract(tmp_path / "in" / "a.csv", line(1), csv_record(line(2), sales="n/a"))
    with pytest.raises(
        extracts.BadRecordError, match="a.csv, line 3: bad_value in sales"
    ):
        extracts.stage_extracts(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_infers_column_types_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'whole,gap,huge,day\n 007 ,1,9223372036854775808,1/2/2024\n"+3",,1,2024-01-02\nragged\n'
    )
    (tmp_path / "b.csv").write_text("whole\n1\nwhole\n")
    (tmp_path / "c.csv").write_text("no records\n")
    (tmp_path / "d.csv").write_text("\nno header\n")
    expected = [
        ("a.csv", 1, "whole", "bigint", 2, 0),
        ("a.csv", 2, "gap", "double", 2, 1),
        ("a.csv", 3, "huge", "double", 2, 0),
        ("a.csv", 4, "day", "string", 2, 0),
        ("b.csv", 1, "whole", "string", 2, 0),
        ("c.csv", 1, "no records", "string", 0, 0),
    ]
    assert_same_rows(
        infer_column_types(read_lines(spark, str(tmp_path))).collect(), expected
    )


def test_read_dataset_combines_csv_files_into_one_typed_dataframe(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',Sales,Sales,Note\n0, 1.5,x,"a, b"\n')
    (tmp_path / "b.csv").write_text(",Sales,Sales,Note\n+1,2e1,3,\n")
    df = read_dataset(spark, f"{tmp_path}/*.csv")
    assert df.columns == ["Unnamed: 0", "Sales", "Sales.1", "Note"]
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert_same_rows(df.collect(), [(0, 1.5, "x", "a, b"), (1, 20.0, "3", None)])


def test_read_dataset_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        read_dataset(spark, f"{tmp_path}/*.csv")


def test_reads_hidden_and_nested_data_files(spark, tmp_path):
    input_dir = tmp_path / "_in box"
    names = [
        "root.csv",
        "load_no=2/a.csv",
        "load_no=2/_b.csv",
        "load_no=3/_x/y/c.csv",
        "x/.d.csv",
    ]
    names += ["_metadata/e.csv", "_f=1.csv"]
    for row_id, name in enumerate(names):
        write_extract(input_dir / name, line(row_id))
    for marker in ("_SUCCESS", ".gone.csv.crc"):
        (input_dir / marker).write_text("not\nan extract")
    staged = extracts.stage_extracts(spark, str(input_dir), str(tmp_path / "out"))
    expected = [(0, 1), (1, 2), (2, 2), (3, 3), (4, 1), (5, 1), (6, 1)]
    assert_same_rows(values(staged.lines, "row_id", "load_no"), expected)
    assert staged.rejects.isEmpty()
    for path, file_count in [
        ("load_no=2/_b.csv", 1),
        ("*/{a,_?}.csv", 2),
        ("load_no=[!2]", 1),
    ]:
        assert read_lines(spark, f"{input_dir}/{path}").count() == 2 * file_count
    for path in ("missing", "*.missing"):
        with pytest.raises(FileNotFoundError):
            list_files(spark, f"{input_dir}/{path}")


def test_parses_cells_with_per_file_types_and_reports_rejected_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,x,note\n00417,1.5,"a, ""b"""\n\nragged\n7,"open\n8,, c \n9,a"b",\n'
    )
    (tmp_path / "_b.csv").write_text("id\n1\nid\n")
    (tmp_path / "c.csv").write_text('"broken header\n1\n')
    (tmp_path / "empty.csv").touch()
    lines_df = read_lines(spark, str(tmp_path))
    expected = [
        ("a.csv", 0, 1, "id", "bigint", 417, None, None),
        ("a.csv", 0, 2, "x", "double", None, 1.5, None),
        ("a.csv", 0, 3, "note", "string", None, None, 'a, "b"'),
        ("a.csv", 1, 1, "id", "bigint", 8, None, None),
        ("a.csv", 1, 2, "x", "double", None, None, None),
        ("a.csv", 1, 3, "note", "string", None, None, " c "),
        ("_b.csv", 0, 1, "id", "string", None, None, "1"),
        ("_b.csv", 1, 1, "id", "string", None, None, "id"),
    ]
    assert_same_rows(parse_typed_cells(lines_df).collect(), expected)
    expected_rejects = [
        ("a.csv", 4, "field_count"),
        ("a.csv", 5, "unclosed_quote"),
        ("a.csv", 7, "broken_quoting"),
        ("c.csv", 1, "no_header"),
        ("empty.csv", 1, "no_header"),
    ]
    assert_same_rows(
        values(find_rejected_lines(lines_df), "file_name", "line_no", "reason"),
        expected_rejects,
    )


def test_preserves_quoted_line_breaks_across_file_splits(spark, tmp_path):
    names = ["a\nb", '\r\n\n"x",\n', "plain", '"\n"', "\\\n\r"] * 60
    quoted = ['"' + name.replace('"', '""') + '"' for name in names]
    records = [csv_record(line(n), product_name=raw) for n, raw in enumerate(quoted)]
    write_extract(tmp_path / "in" / "a.csv", *records[5:], '7,"never closed', line(999))
    write_extract(
        tmp_path / "in" / "_b.csv", *(record + "\r" for record in records[:5])
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        staged = extracts.stage_extracts(
            spark, f"{tmp_path}/in", str(tmp_path), multiline=True
        )
    expected = [*enumerate(names), (999, "Tulip")]
    assert_same_rows(values(staged.lines, "row_id", "product_name"), expected)
    assert values(staged.rejects, "file_name", "line_text") == [
        ("a.csv", '7,"never closed')
    ]


def test_quoted_lines_are_not_merged_above_max_record_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillstar.sources.lines.MAX_RECORD_BYTES", 10)
    (tmp_path / "a.csv").write_text('"a\nb"\n"far too\nlong"\n')
    lines = values(
        read_lines(spark, str(tmp_path), multiline=True), "line_no", "line_text"
    )
    assert sorted(lines) == [(1, '"a\nb"'), (3, '"far too'), (4, 'long"')]


def test_read_dataset_parses_multiline_records_and_reports_rejects(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text('"two\nlines",n\n"x\n\ny",1\nragged\n')
    df = read_dataset(
        spark, f"{tmp_path}/a.csv", multiline=True, report_to=str(tmp_path)
    )
    assert [row.asDict() for row in df.collect()] == [{"two\nlines": "x\n\ny", "n": 1}]
    assert values(spark.read.parquet(f"{tmp_path}/left_out"), "line_no") == [6]
    assert "Left out 1 " in caplog.text
