"""Isolated warehouses for running jobs without modifying the source data directory."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from tillstar.functions.columns import quoted
from tillstar.schema import FACT, STAR_SCHEMAS
from tillstar.session import map_concurrently
from tillstar.sources.tables import read_table, table_path
from tillstar.storage import new_working_folder
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.star import ORDER_YEAR

_sandboxes: list[Warehouse] = []


def create_sandbox(spark: SparkSession) -> Warehouse:
    """Create a warehouse with its own database and working directory, but no tables."""
    warehouse = Warehouse(spark, f"sandbox_{uuid.uuid4().hex}")
    warehouse.create_database(new_working_folder(spark, "sandbox"))
    _sandboxes.append(warehouse)
    return warehouse


def drop_sandboxes() -> None:
    """Drop this process's sandbox databases so they do not accumulate in a shared metastore."""
    while _sandboxes:
        warehouse = _sandboxes.pop()
        warehouse.spark.sql(
            f"DROP DATABASE IF EXISTS {quoted(warehouse.database)} CASCADE"
        )


def create_sandbox_copy(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(STAR_SCHEMAS)
) -> Warehouse:
    """Create a sandbox with ``tables`` copied from ``data_dir`` and all other tables empty."""
    warehouse = create_sandbox(spark).set_up()
    import_folder(warehouse, data_dir, tables)
    return warehouse


def import_folder(warehouse: Warehouse, data_dir: str, tables: Collection[str]) -> None:
    """Copy ``tables`` from ``data_dir`` into a warehouse concurrently, without a shuffle."""
    spark = warehouse.spark
    map_concurrently(
        spark,
        lambda name: warehouse.import_rows(name, read_table(spark, data_dir, name)),
        tables,
    )


def create_sandbox_view(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Warehouse:
    """Create a read-only sandbox of views over ``data_dir``, without copying any data."""
    warehouse = create_sandbox(spark)
    for name in tables:
        year_sql = (
            f", CAST(order_date_key DIV 10000 AS INT) AS {ORDER_YEAR}"
            if name == FACT
            else ""
        )
        path = quoted(table_path(data_dir, name))
        spark.sql(
            f"CREATE VIEW {warehouse.sql_name(name)} AS SELECT *{year_sql} FROM parquet.{path}"
        )
    return warehouse
