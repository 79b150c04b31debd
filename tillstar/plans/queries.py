"""Entry points that run the end-to-end jobs on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.clean_orders import clean_table
from tillstar.plans.report_runs import run_exploration, run_warehouse_reports
from tillstar.sources.tables import read_order_sheet
from tillstar.storage import resolve_output_folder
from tillstar.warehouse.star import StarSchema


def clean_order_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the order sheet, write it, and return the written table."""
    return clean_table(
        read_order_sheet(spark, data_dir), resolve_output_folder(spark, output)
    )


def exploration_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every exploratory analysis of the order sheet and return the manifest."""
    return run_exploration(
        read_order_sheet(spark, data_dir), resolve_output_folder(spark, output)
    )


def warehouse_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every standard report on the star schema and return the manifest."""
    star = StarSchema.from_folder(spark, data_dir)
    return run_warehouse_reports(star, resolve_output_folder(spark, output))
