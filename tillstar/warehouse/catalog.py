"""Warehouse storage, backed by a database of Parquet tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis
from pyspark.sql.types import StructType

from tillstar.functions.columns import explode_records, quoted
from tillstar.operators.merge import append_rows
from tillstar.schema import FACT, STAGING, STAR_SCHEMAS, WAREHOUSE_SCHEMAS
from tillstar.storage import (
    latest_version_path,
    make_folder,
    glob_paths,
    next_version_path,
    publish_version,
)
from tillstar.warehouse.star import (
    DATE_PARTITIONS,
    ORDER_YEAR,
    StarSchema,
    date_partition,
)

# Epoch milliseconds: Parquet keeps statistics for numbers, but not for Spark's default timestamps.
LOADED_AT = "loaded_at_ms"

# Bloom filters let Parquet skip row groups when filtering by product or location.
BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.enabled#location_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

_BUCKETS_MARKER = "_buckets_"
_STAGED_MARKER = "_staged_"
_CLUSTERED_FACT_PREFIX = f"{FACT}_layout_"


@dataclass(frozen=True)
class Warehouse:
    """A database containing a staging table, five dimensions and the sales fact table.

    The star schema is insert-only and assumes a single writer. In addition to their declared
    columns, its tables store the load timestamp ``loaded_at_ms``. The fact table also stores the
    partition column ``order_year`` and, after reclustering, ``order_month_key``.
    """

    spark: SparkSession
    database: str

    def set_up(
        self, location: str | None = None, fact_buckets: int | None = None
    ) -> Warehouse:
        """Create the database and tables if they do not exist, preserving existing data.

        ``fact_buckets`` buckets a new fact table by ``sales_key``. This avoids shuffling it in
        joins with batches too large to broadcast, at the cost of one file per bucket and year in
        each load. The bucket count is stored alongside the data and cannot be changed later.
        """
        self.create_database(location)
        if fact_buckets and not glob_paths(self.spark, self._folder(FACT)):
            make_folder(
                self.spark, f"{self._folder(FACT)}/{_BUCKETS_MARKER}{fact_buckets}"
            )
        for name, schema in WAREHOUSE_SCHEMAS.items():
            audit_column_ddl = f", {LOADED_AT} BIGINT" if name in STAR_SCHEMAS else ""
            if name != FACT:
                self._create_table(name, schema.toDDL() + audit_column_ddl)
        self._register_fact()
        return self

    def create_database(self, location: str | None = None) -> None:
        """Create the database if it does not exist, by default in Spark's warehouse directory."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}"
        if location:
            self.spark.sql(
                statement + " LOCATION {at}", at=make_folder(self.spark, location)
            )
        else:
            self.spark.sql(statement)

    def side_table(self, name: str, schema: StructType) -> str:
        """Create an auxiliary table, such as a job log, if needed and return its qualified name."""
        self._create_table(name, schema.toDDL())
        return self.sql_name(name)

    def sql_name(self, name: str) -> str:
        """Return the qualified name of a table, view or function in this warehouse."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def stored(self, name: str) -> DataFrame:
        """Read a table, including its audit and partition columns."""
        return self.spark.table(self.sql_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table without its audit and partition columns."""
        return self.stored(name).drop(LOADED_AT, *DATE_PARTITIONS)

    def refresh(self) -> Warehouse:
        """Refresh the star schema's cached metadata to pick up rows added by other sessions."""
        self._register_fact()
        for name in STAR_SCHEMAS:
            self.spark.catalog.refreshTable(self.sql_name(name))
        return self

    def star(self) -> StarSchema:
        """Return the star schema backed by the catalog tables."""
        return StarSchema(lambda name: self.stored(name).drop(LOADED_AT))

    def additions(self, since: datetime | None = None) -> StarSchema:
        """Return the star schema with only facts added by loads, at or after ``since`` if given."""
        since_ms = int(since.timestamp() * 1000) if since else 0
        loaded_facts = self.stored(FACT).filter(col(LOADED_AT) >= since_ms)
        return self.star().with_fact(loaded_facts.drop(LOADED_AT))

    def snapshot(self) -> StarSchema:
        """Return a snapshot of the star schema that is unaffected by later loads.

        Fact files are listed first. Loads write dimensions before facts, so this preserves
        referential integrity even during a concurrent load.
        """
        paths = {name: self._folder(name) for name in STAR_SCHEMAS} | {
            FACT: self._fact_folder()
        }
        tables = {
            name: self.spark.read.schema(STAR_SCHEMAS[name]).parquet(paths[name])
            for name in sorted(STAR_SCHEMAS, key=lambda name: name != FACT)
        }
        return StarSchema(tables.__getitem__)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a star schema table with a load timestamp and return the row count."""
        if name == FACT:
            rows = self._arranged(_with_partition_columns(rows))
        timestamped_rows = rows.withColumn(LOADED_AT, unix_millis(current_timestamp()))
        return append_rows(timestamped_rows, self.sql_name(name))

    def import_rows(self, name: str, rows: DataFrame) -> None:
        """Import rows from another warehouse with their original keys and a null load timestamp."""
        if name == FACT:
            rows = _with_partition_columns(rows)
            if num_buckets := self._fact_buckets():
                rows = rows.repartition(num_buckets, "sales_key")
        imported_rows = rows.withColumn(LOADED_AT, lit(None).cast("bigint"))
        imported_rows.select(*self.stored(name).columns).write.insertInto(
            self.sql_name(name)
        )

    def recover_fact(self) -> None:
        """Recover fact partitions that an interrupted job may have written but not registered."""
        if not self._register_fact():
            self.spark.catalog.recoverPartitions(self.sql_name(FACT))

    def rearrange_fact(
        self,
        cluster: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Rewrite the fact table into monthly partitions, applying ``cluster`` unless bucketed.

        Rows are written to a new directory, which is published atomically once ``validate``
        passes, so an interruption leaves either the old or the new version. The old files are
        retained for in-flight readers.
        """
        self.recover_fact()
        version_path = next_version_path(
            self.spark, self._folder(_CLUSTERED_FACT_PREFIX)
        )
        temp_table = version_path.rpartition("/")[2]
        self._create_fact(temp_table, version_path)
        try:
            df = _with_partition_columns(self.stored(FACT))
            df = self._arranged(df) if self._fact_buckets() else cluster(df)
            df.select(*self.stored(temp_table).columns).write.insertInto(
                self.sql_name(temp_table)
            )
            validate(self.table(temp_table))
        finally:
            self.spark.sql(f"DROP TABLE {self.sql_name(temp_table)}")
        publish_version(self.spark, version_path)
        self._register_fact()

    def replace_staging(self, lines: DataFrame, count: int) -> None:
        """Overwrite the staging table, then record the row ``count`` in a completion marker."""
        staged_lines = lines.select(*WAREHOUSE_SCHEMAS[STAGING].names)
        staged_lines.write.insertInto(self.sql_name(STAGING), overwrite=True)
        make_folder(self.spark, f"{self._folder(STAGING)}/{_STAGED_MARKER}{count}")

    def staged_count(self) -> int | None:
        """Return the expected staging row count, or None if the last write did not complete."""
        return self._marked_number(STAGING, _STAGED_MARKER)

    def describe(self) -> DataFrame:
        """Return each declared column with its catalog data type and its table's row count."""

        def describe_table(name: str) -> DataFrame:
            df = self.table(name)
            columns = explode_records(
                {"table_name": name, "column_name": column, "data_type": data_type}
                for column, data_type in df.dtypes
            )
            return df.agg(F.count("*").alias("row_count")).select(columns, "row_count")

        return reduce(DataFrame.unionByName, map(describe_table, WAREHOUSE_SCHEMAS))

    def _marked_number(self, table: str, prefix: str) -> int | None:
        marker_paths = glob_paths(self.spark, f"{self._folder(table)}/{prefix}*")
        return int(marker_paths[0].rpartition(prefix)[2]) if marker_paths else None

    def _fact_buckets(self) -> int | None:
        return self._marked_number(FACT, _BUCKETS_MARKER)

    def _fact_folder(self) -> str:
        return latest_version_path(
            self.spark, self._folder(_CLUSTERED_FACT_PREFIX)
        ) or self._folder(FACT)

    def _register_fact(self) -> bool:
        """Register the fact table at its current path and return whether the catalog changed."""
        path = self._fact_folder()
        name = self.sql_name(FACT)
        if self.spark.catalog.tableExists(name):
            if path == self._folder(FACT) or self._is_stored_in(name, path):
                return False
            # The table is external, so dropping it removes the metadata but keeps the files.
            self.spark.sql(f"DROP TABLE {name}")
        self._create_fact(FACT, path)
        self.spark.catalog.recoverPartitions(name)
        return True

    def _is_stored_in(self, table: str, path: str) -> bool:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        location = next(row.data_type for row in metadata if row.col_name == "Location")
        return location.rstrip("/").rpartition("/")[2] == path.rpartition("/")[2]

    def _create_fact(self, name: str, path: str) -> None:
        layout = f"PARTITIONED BY ({ORDER_YEAR} INT)"
        if path != self._folder(FACT):
            options = ", ".join(
                f"'{key}' = '{value}'" for key, value in BLOOM_FILTERS.items()
            )
            partition_ddl = ", ".join(f"{column} INT" for column in DATE_PARTITIONS)
            layout = f"OPTIONS ({options}) PARTITIONED BY ({partition_ddl})"
        if buckets := self._fact_buckets():
            layout += f" CLUSTERED BY (sales_key) SORTED BY (order_date_key) INTO {buckets} BUCKETS"
        columns = f"{STAR_SCHEMAS[FACT].toDDL()}, {LOADED_AT} BIGINT"
        self._create_table(name, columns, layout, path)

    def _arranged(self, facts: DataFrame) -> DataFrame:
        """Repartition facts to write few, balanced, date-sorted files. Spark splits skewed days."""
        if num_buckets := self._fact_buckets():
            return facts.repartition(num_buckets, "sales_key")
        rebalanced_facts = facts.hint("rebalance", "order_date_key")
        return rebalanced_facts.sortWithinPartitions(*DATE_PARTITIONS, "order_date_key")

    def _create_table(
        self, name: str, columns: str, layout: str = "", path: str = ""
    ) -> None:
        """Create the table if missing, with an explicit location to pick up any existing files."""
        if self.spark.catalog.tableExists(self.sql_name(name)):
            return
        path = make_folder(self.spark, path or self._folder(name))
        definition = f"{self.sql_name(name)} ({columns}) USING parquet {layout}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {definition} LOCATION {{at}}", at=path
        )

    def _folder(self, name: str) -> str:
        return f"{unquote(self.spark.catalog.getDatabase(self.database).locationUri)}/{name}"


def _with_partition_columns(facts: DataFrame) -> DataFrame:
    return facts.withColumns({name: date_partition(name) for name in DATE_PARTITIONS})
