"""Command-line interface: ``python -m tillstar <command>``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import clean_orders, load_extracts, report_runs
from tillstar.schema import FEED_SCHEMA, STAGING, WAREHOUSE_SCHEMAS
from tillstar.session import build_session
from tillstar.sources.datasets import read_dataset
from tillstar.sources.extracts import stage_extracts
from tillstar.sources.headers import with_snake_case_names
from tillstar.sources.workbooks import read_columns
from tillstar.storage import remove_working_folders, write_table
from tillstar.streaming import alerts, quality, totals, warehouse_load
from tillstar.streaming.feed import read_feed
from tillstar.warehouse import loading, quarantine
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.layout import lay_out_fact, recluster_live_fact
from tillstar.warehouse.repair import repair_orphans
from tillstar.warehouse.sandbox import drop_sandboxes

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_QUERY_PACKAGES = (
    "sources",
    "warehouse",
    "reports",
    "cleaning",
    "exploration",
    "models",
    "plans",
)
_STANDALONE_STREAMS = {
    "monthly-sales": totals.start_monthly_sales,
    "category-year-kpis": totals.start_category_year_kpis,
    "feed-quality": quality.start_feed_quality,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session and show the first rows of the result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    with build_session() as spark:
        try:
            run_command(spark, options)
        finally:
            drop_sandboxes()
            remove_working_folders(spark)


def run_command(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command and preview its result. Exit with an error on rejected deliveries."""
    result = options.command(spark, options)
    if result is None:
        return
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
    if options.command in (_load_extracts, _load_feed) and "status" in result.columns:
        current_df = (
            result.filter("is_current") if "is_current" in result.columns else result
        )
        if rejected := current_df.filter(
            current_df["status"] != loading.LOADED
        ).count():
            raise SystemExit(f"Rejected deliveries: {rejected}. The load log says why.")


def build_parser() -> ArgumentParser:
    """Build the argument parser. Parsed options expose the selected handler as ``command``."""
    parser = ArgumentParser(
        prog="tillstar", description="Retail order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *paths: str, warehouse: bool = False
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(path)
        if warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the name of the database"
            )
            sub.add_argument(
                "--location", help="its folder, unless the catalog knows it"
            )
            sub.add_argument(
                "--fact-buckets", type=int, help="bucket a new fact, for huge batches"
            )
        return sub

    extracts = add_command("load-extracts", _load_extracts, "folder", warehouse=True)
    add_command("load-batch", _load_batch, "lines", warehouse=True)
    load_feed = add_command("load-feed", _load_feed, "feed", warehouse=True)
    load_feed.add_argument(
        "--quarantine", action="store_true", help="load row by row instead"
    )
    add_command("report", _report, "output", warehouse=True)
    cluster_fact = add_command("lay-out-fact", _lay_out_fact, warehouse=True)
    cluster_fact.add_argument(
        "output", nargs="?", help="write a copy here and leave the fact as it is"
    )
    add_command("repair-orphans", _repair_orphans, warehouse=True)
    stage = add_command("stage-csv", _stage_csv, "folder", "output")
    stage.add_argument("--strict", action="store_true", help="fail on any bad record")
    clean_csv = add_command("clean-csv", _clean_csv, "folder", "output")
    clean_workbooks = add_command(
        "clean-workbooks", _clean_workbooks, "folder", "output"
    )
    explore = add_command("explore", _explore, "input", "output")
    explore.add_argument(
        "--date-format", help="a Spark datetime pattern, such as dd.MM.yyyy"
    )
    for sub in (extracts, stage, clean_csv, explore):
        sub.add_argument(
            "--multiline", action="store_true", help="quoted text may span lines"
        )
    for sub in (clean_csv, clean_workbooks):
        sub.add_argument(
            "--narrow-types", action="store_true", help="store the smallest types"
        )
    for sub in (clean_workbooks, explore):
        sub.add_argument(
            "--sheet", default=clean_orders.ORDERS_SHEET, help="the sheet's name"
        )
    stream_totals = add_command("stream-totals", _stream_totals, "inbox", "output")
    stream_totals.add_argument("--of", required=True, choices=_STANDALONE_STREAMS)
    stream_load = add_command(
        "stream-load", _stream_load, "inbox", "output", warehouse=True
    )
    stream_alerts = add_command(
        "stream-alerts", _stream_alerts, "inbox", "output", warehouse=True
    )
    for sub in (stream_totals, stream_load, stream_alerts):
        sub.add_argument(
            "--interval", help="keep polling, such as '5 minutes'; else catch up once"
        )
        sub.add_argument("--max-files", type=int, help="the most files in one batch")
    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(named_queries()))
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a folder for the whole result and what else it writes"
    )
    return parser


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries that run on a data directory, keyed by name."""
    modules = [
        import_module(f"tillstar.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _init_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse).set_up(
        options.location, options.fact_buckets
    )


def _load_extracts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a folder of CSV extracts into the warehouse and publish its KPIs."""
    warehouse = _init_warehouse(spark, options)
    return load_extracts.load_extract_folder(
        warehouse, options.folder, multiline=options.multiline
    )


def _load_batch(spark: SparkSession, options: Namespace) -> None:
    """Load one Parquet batch of order lines atomically."""
    batch_df = spark.read.schema(WAREHOUSE_SCHEMAS[STAGING]).parquet(options.lines)
    result = loading.load_batch(_init_warehouse(spark, options), batch_df)
    if result.status != loading.LOADED:
        raise SystemExit(f"The batch was rejected: {result.status}")
    print(result)


def _load_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a Parquet feed as one atomic batch per delivery."""
    warehouse = _init_warehouse(spark, options)
    feed = spark.read.schema(FEED_SCHEMA).parquet(options.feed)
    if options.quarantine:
        quarantine.load_with_quarantine(warehouse, feed)
        return (
            quarantine.get_last_load_outcomes(warehouse, feed)
            .groupBy("outcome")
            .count()
        )
    return loading.load_feed(warehouse, feed)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the KPI table and all business reports for the warehouse."""
    return report_runs.run_warehouse_reports(
        _init_warehouse(spark, options).snapshot(), options.output
    )


def _lay_out_fact(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Cluster the fact table by order date for faster reads and verify the result."""
    warehouse = _init_warehouse(spark, options)
    if options.output:
        return lay_out_fact(warehouse.snapshot(), options.output)
    recluster_live_fact(warehouse)
    return None


def _repair_orphans(spark: SparkSession, options: Namespace) -> None:
    """Insert placeholder dimension rows for orphaned foreign keys in the fact table."""
    print(repair_orphans(_init_warehouse(spark, options)))


def _stage_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage CSV extracts as a typed table and quarantine invalid records."""
    return stage_extracts(
        spark, options.folder, options.output, options.strict, options.multiline
    ).rejects


def _clean_csv(spark: SparkSession, options: Namespace) -> None:
    """Clean a folder of CSV files for analysis."""
    clean_orders.clean_csv_folder(
        spark, options.folder, options.output, options.narrow_types, options.multiline
    )


def _clean_workbooks(spark: SparkSession, options: Namespace) -> None:
    """Clean a folder of workbooks for analysis."""
    clean_orders.clean_workbook_folder(
        spark, options.folder, options.output, options.sheet, options.narrow_types
    )


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile, clean and analyse order lines from Parquet, CSV or workbooks."""
    if options.input.rstrip("/").endswith(".parquet"):
        orders_df = spark.read.parquet(options.input)
    elif options.input.endswith(".csv"):
        raw_df = read_dataset(
            spark, options.input, multiline=options.multiline, report_to=options.output
        )
        orders_df = with_snake_case_names(raw_df)
    else:
        sheets = read_columns(spark, options.input, options.sheet)
        sheets.report_problems(options.output)
        orders_df = sheets.rows
    return report_runs.run_exploration(orders_df, options.output, options.date_format)


def _stream_totals(spark: SparkSession, options: Namespace) -> None:
    """Update an aggregate table as feed files arrive."""
    feed = read_feed(spark, options.inbox, options.max_files)
    _STANDALONE_STREAMS[options.of](
        feed, options.output, options.interval
    ).awaitTermination()


def _stream_load(spark: SparkSession, options: Namespace) -> None:
    """Load feed files into the warehouse as they arrive."""
    feed = read_feed(spark, options.inbox, options.max_files)
    warehouse = _init_warehouse(spark, options)
    query = warehouse_load.start_warehouse_load(
        feed, warehouse, options.output, options.interval
    )
    query.awaitTermination()


def _stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Raise alerts for deep discounts as feed files arrive."""
    feed = read_feed(spark, options.inbox, options.max_files)
    warehouse = _init_warehouse(spark, options)

    def read_customers() -> DataFrame:
        return warehouse.refresh().star().customers

    query = alerts.start_discount_alerts(
        feed, read_customers, options.output, interval=options.interval
    )
    query.awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    query = named_queries()[options.name]
    writes_tables = "output" in inspect.signature(query).parameters
    result = query(
        spark, options.data_dir, **({"output": options.output} if writes_tables else {})
    )
    return (
        write_table(result, options.output, options.name) if options.output else result
    )
