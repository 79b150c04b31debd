"""End-to-end tests that run each job through its CLI command."""

from __future__ import annotations

import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADERS,
    arrow_table,
    assert_same_rows,
    csv_record,
    feed_rows,
    line,
    values,
    write_extract,
)
from tests.workbook_files import write_workbook
from tillstar.cli import build_parser, run_command
from tillstar.plans.report_runs import EXPLORATION_REPORTS, WAREHOUSE_REPORTS
from tillstar.reports.lines import order_lines
from tillstar.streaming.alerts import read_alerts
from tillstar.streaming.tables import read_current_result
from tillstar.warehouse.catalog import Warehouse

LINES = [
    line(n, sales=amount, postal_code=None)
    for n, amount in enumerate([1, 2, 3, 4, 100])
]


@pytest.fixture
def run(spark):
    def invoke_command(*args):
        options = build_parser().parse_args(map(str, args))
        return options.command(spark, options)

    return invoke_command


@pytest.fixture
def database() -> str:
    return f"shop_{uuid.uuid4().hex}"


def test_load_extracts_is_idempotent_and_retries_corrected_files(
    spark, run, database, tmp_path
):
    folder = tmp_path / "extracts"
    write_extract(folder / "load_no=1" / "a.csv", line(1), line(2, segment="Other"))
    write_extract(folder / "load_no=2" / "a.csv", line(3))
    write_extract(folder / "load_no=2" / "b.csv", line(4))
    write_extract(folder / "load_no=9" / "header only.csv")
    malformed_record = csv_record(line(5), sales="?")
    write_extract(folder / "load_no=10" / "a.csv", line(3, sales=99), malformed_record)
    command = [
        "load-extracts",
        folder,
        "--warehouse",
        database,
        "--location",
        tmp_path / "shop",
    ]
    log = [
        (1, "customer_conflict", 0),
        (2, "loaded", 2),
        (9, "loaded", 0),
        (10, "bad_value", 0),
    ]
    for _ in range(2):
        assert_same_rows(values(run(*command), "load_no", "status", "facts_added"), log)
    rejects_df = spark.table(f"{database}.extract_rejects")
    assert values(rejects_df, "load_no", "line_no", "column_name") == [(10, 3, "sales")]

    write_extract(
        folder / "load_no=10" / "a.csv", line(3, sales=99), line(5, sales=123)
    )
    log.append((10, "loaded", 1))
    assert_same_rows(values(run(*command), "load_no", "status", "facts_added"), log)
    stored_df = order_lines(Warehouse(spark, database).star())
    assert_same_rows(
        values(stored_df, "sales_key", "sales"), [(3, 10), (4, 10), (5, 123)]
    )
    assert values(spark.table(f"{database}.kpi_category_year"), "total_sales") == [143]


def test_load_extracts_never_silently_skips_files(spark, run, database, tmp_path):
    write_extract(tmp_path / "load_no=2" / "a.csv", line(1))
    write_extract(
        tmp_path / "load_no=2" / "_b.csv", csv_record(line(2), city='"Al\npha"')
    )
    write_extract(tmp_path / "load_no=2" / "late" / "c.csv", line(3))
    command = ["load-extracts", tmp_path, "--warehouse", database, "--multiline"]
    assert values(run(*command), "status", "facts_added") == [("loaded", 3)]
    write_extract(tmp_path / "root.csv", line(4))
    with pytest.raises(ValueError, match="root.csv is in no folder"):
        run(*command)


def test_rejected_delivery_fails_command_and_persists_load_log(
    spark, database, tmp_path
):
    def run_cli(*args):
        options = build_parser().parse_args([*map(str, args), "--warehouse", database])
        run_command(spark, options)

    write_extract(tmp_path / "in" / "a.csv", "cut,off")
    with pytest.raises(SystemExit, match="Rejected deliveries: 1"):
        run_cli("load-extracts", tmp_path / "in")
    write_extract(tmp_path / "in" / "a.csv", line(1))
    run_cli("load-extracts", tmp_path / "in")
    feed = arrow_table("order_feed", feed_rows([line(2, city=None)], [line(2)]))
    pq.write_table(feed, tmp_path / "feed.parquet")
    with pytest.raises(SystemExit, match="Rejected deliveries: 1"):
        run_cli("load-feed", tmp_path / "feed.parquet")
    log = values(spark.table(f"{database}.feed_load_log"), "status", "facts_added")
    assert sorted(log) == [("loaded", 1), ("missing_value", 0)]


def test_reports_from_unpartitioned_extracts_overwrite_old_output(
    spark, run, database, tmp_path
):
    write_extract(
        tmp_path / "extracts" / "a.csv", line(1), line(2, order_date=date(2023, 1, 1))
    )
    run("load-extracts", tmp_path / "extracts", "--warehouse", database)
    output_dir = tmp_path / "reports"
    # Simulate partial output from an interrupted run.
    (output_dir / "yearly_trend").mkdir(parents=True)
    (output_dir / "yearly_trend" / "part-0.parquet").write_text("half written")
    manifest_df = run("report", output_dir, "--warehouse", database)
    manifest = {name: rest for name, *rest in manifest_df.collect()}
    assert (
        {path.name for path in output_dir.iterdir()}
        == set(manifest)
        == set(WAREHOUSE_REPORTS)
    )
    assert (manifest["yearly_trend"], manifest["above_average_lines"]) == (
        [2, 20],
        [0, None],
    )
    assert values(
        run("lay-out-fact", tmp_path, "--warehouse", database), "total_sales"
    ) == [20]


def assert_cleaned(spark, output_dir, sales_type):
    cleaned_df = spark.read.parquet(str(output_dir / "cleaned"))
    expected = [(1, "Low"), (2, "Low"), (3, "Medium"), (4, "High"), (7, "High")]
    assert_same_rows(values(cleaned_df, "sales", "sales_category"), expected)
    assert set(values(cleaned_df, "postal_code", "shipping_duration")) == {(5401, 3)}
    assert (
        "row_id" not in cleaned_df.columns
        and ("sales", sales_type) in cleaned_df.dtypes
    )


def test_clean_csv_writes_cleaned_data_rejects_and_profile(spark, run, tmp_path):
    write_extract(tmp_path / "in" / "a.csv", *LINES[:2], "cut,off")
    write_extract(tmp_path / "in" / "b.csv", *LINES[2:])
    run("clean-csv", tmp_path / "in", tmp_path, "--narrow-types")
    assert_cleaned(spark, tmp_path, "float")
    rejects, profile = (
        spark.read.parquet(str(tmp_path / name)) for name in ("rejects", "profile")
    )
    assert values(rejects, "file_name", "line_text") == [("a.csv", "cut,off")]
    assert values(profile.filter("missing_count = 5"), "column_name") == ["postal_code"]


def test_clean_workbooks_reads_named_sheet_and_reports_problem_files(
    spark, run, tmp_path
):
    sheet = [HEADERS, *(list(row.values()) for row in LINES)]
    write_workbook(tmp_path / "in" / "a.xlsx", {"Lines": sheet})
    write_workbook(tmp_path / "in" / "b.xlsx", {"Orders": sheet})
    run("clean-workbooks", tmp_path / "in", tmp_path, "--sheet", "Lines")
    assert_cleaned(spark, tmp_path, "double")
    assert values(spark.read.parquet(str(tmp_path / "problem_files")), "file_name") == [
        "b.xlsx"
    ]


def test_explore_reads_csv_with_source_headers_and_custom_date_format(
    spark, run, tmp_path
):
    dates = {"order_date": "15.01.2024", "ship_date": "18.01.2024"}
    write_extract(
        tmp_path / "orders.csv", *(csv_record(row, **dates) for row in LINES), "cut,off"
    )
    manifest_df = run(
        "explore", tmp_path / "orders.csv", tmp_path, "--date-format", "dd.MM.yyyy"
    )
    assert values(spark.read.parquet(str(tmp_path / "left_out")), "line_text") == [
        "cut,off"
    ]
    assert set(values(manifest_df, "report")) == {
        "profile_columns",
        *EXPLORATION_REPORTS,
    }
    assert values(manifest_df.filter("report = 'monthly_sales'"), "control_total") == [
        17
    ]
    assert_cleaned(spark, tmp_path, "double")


def test_batch_and_streaming_commands_process_feed(spark, run, database, tmp_path):
    landing_dir = tmp_path / "inbox"
    warehouse_args = ["--warehouse", database]
    landing_dir.mkdir()
    rows = feed_rows([line(1, discount="0.5"), line(2, city=None)])
    pq.write_table(arrow_table("order_feed", rows), landing_dir / "1.parquet")
    with pytest.raises(SystemExit, match="missing_value"):
        run("load-batch", landing_dir, *warehouse_args)
    assert values(run("load-feed", landing_dir, *warehouse_args), "status") == [
        "missing_value"
    ]
    run("stream-load", landing_dir, tmp_path / "load", *warehouse_args)
    outcomes_df = run("load-feed", landing_dir, "--quarantine", *warehouse_args)
    assert dict(outcomes_df.collect()) == {"already_loaded": 1, "missing_value": 1}
    run("stream-alerts", landing_dir, tmp_path / "alerts", *warehouse_args)
    assert values(read_alerts(spark, str(tmp_path / "alerts")), "stored_segment") == [
        "Trade"
    ]
    run("stream-totals", landing_dir, tmp_path / "totals", "--of", "monthly-sales")
    assert values(
        read_current_result(spark, str(tmp_path / "totals")), "total_sales"
    ) == [10]


def test_query_command_runs_named_query(spark, run, odd_dir, tmp_path):
    assert run("query", "top_products", odd_dir).count() == 5
    run("query", "approx_outliers_cap", odd_dir, "--output", tmp_path)
    fences = spark.read.parquet(str(tmp_path / "approx_outliers_cap")).first()
    sales = values(spark.read.parquet(str(tmp_path / "capped")), "sales")
    assert len(sales) == pq.read_metadata(f"{odd_dir}/order_sheet.parquet").num_rows
    assert max(filter(None, sales)) == fences.upper_fence
