"""Data quality checks for the extracts archived in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.extracts import build_reject_report
from tillstar.sources.tables import read_table


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected extract lines and their reasons, for reporting to the data provider."""
    return build_reject_report(read_table(spark, data_dir, "extract_lines"))
