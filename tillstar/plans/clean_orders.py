"""Jobs that clean analyst-supplied files and write a table of order lines.

Each job writes its tables to subfolders of ``output``, overwriting those of any earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.narrowing import downcast_numeric_columns
from tillstar.cleaning.orders import clean_orders
from tillstar.cleaning.profiling import profile
from tillstar.session import run_concurrently
from tillstar.sources import extracts, workbooks
from tillstar.storage import write_table, write_tables

ORDERS_SHEET = "Orders"


def clean_table(
    lines: DataFrame,
    output: str,
    downcast: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Write and read back the ``cleaned`` table, optionally downcast to the smallest safe types."""
    cleaned = clean_orders(lines, date_format=date_format)
    return write_table(
        downcast_numeric_columns(cleaned) if downcast else cleaned, output, "cleaned"
    )


def clean_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    downcast: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Combine and clean CSV extracts. Also writes the ``profile`` and ``rejects`` tables."""
    records = extracts.read_records(
        spark, folder, extracts.ANALYST_FORMAT, multiline=multiline
    )
    lines = extracts.get_valid_records(records).select(
        "file_name", *extracts.ANALYST_FORMAT.types
    )
    return _clean_and_report(
        lines, output, downcast, rejects=extracts.get_rejected_records(records)
    )


def clean_workbook_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    sheet: str | int = ORDERS_SHEET,
    downcast: bool = False,
) -> DataFrame:
    """Combine and clean one sheet per workbook. Also writes ``profile`` and ``problem_files``."""
    sheets = workbooks.read_columns(spark, folder, sheet)
    return _clean_and_report(
        sheets.rows, output, downcast, problem_files=sheets.problems
    )


def _clean_and_report(
    lines: DataFrame, output: str, downcast: bool, **reports: DataFrame
) -> DataFrame:
    cleaned, _ = run_concurrently(
        lines.sparkSession,
        lambda: clean_table(lines, output, downcast),
        lambda: write_tables(reports | {"profile": profile(lines)}, output),
    )
    return cleaned
