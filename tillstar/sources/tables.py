"""Read tables from a data folder, where each is a ``<table>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order line extract used by analysts."""
    return read_table(spark, data_dir, "order_sheet")
