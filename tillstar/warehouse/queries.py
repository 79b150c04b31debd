"""Warehouse jobs that run on a data directory. Jobs that write use a sandbox copy."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.operators.constraints import count_violations
from tillstar.operators.merge import append_rows, append_unseen
from tillstar.reports.kpis import by_date_range
from tillstar.reports.lines import order_lines
from tillstar.schema import FACT, STAGING, WAREHOUSE_SCHEMAS
from tillstar.sources.tables import read_table
from tillstar.storage import materialize, resolve_output_folder
from tillstar.warehouse import (
    audits,
    dimensions,
    loading,
    publishing,
    quarantine,
    repair,
    sandbox,
)
from tillstar.warehouse.catalog import LOADED_AT, Warehouse
from tillstar.warehouse.facts import load_facts
from tillstar.warehouse.layout import lay_out_fact, recluster_live_fact
from tillstar.warehouse.staging import STAGING_RULES, refresh_staging
from tillstar.warehouse.star import StarSchema

log = logging.getLogger(__name__)

# A range spanning a year end and a leap day, a single day, and a year before the first order.
ACCEPTANCE_RANGES = (
    (date(2023, 3, 15), date(2024, 2, 29)),
    (date(2024, 11, 12), date(2024, 11, 12)),
    (date(2019, 1, 1), date(2019, 12, 31)),
)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a data directory into a new database, rerun setup, and describe its tables."""
    warehouse = sandbox.create_sandbox(spark).set_up()
    sandbox.import_folder(warehouse, data_dir, WAREHOUSE_SCHEMAS)
    return warehouse.set_up().describe()


def reload_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after a full refresh from the feed's latest batch."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir, [STAGING])
    feed = read_table(spark, data_dir, "order_feed")
    latest_load_no = feed.agg(F.max("load_no")).first()[0]
    refresh_staging(warehouse, feed.filter(col("load_no") == latest_load_no))
    return warehouse.table(STAGING)


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an insert-only history from the staged lines and each new ``row_id`` in the feed.

    Deduplicating by earliest batch and arrival is equivalent to appending the batches in order,
    but scans the history once instead of once per batch.
    """
    initial_df = read_table(spark, data_dir, STAGING).withColumn(
        "load_no", lit(None).cast("int")
    )
    history_table = sandbox.create_sandbox(spark).side_table(
        "line_history", initial_df.schema
    )
    append_rows(initial_df, history_table)
    feed = read_table(spark, data_dir, "order_feed")
    append_unseen(feed, history_table, ["row_id"], order_by=["load_no", "arrival_no"])
    return spark.table(history_table)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dimension from the full feed, assigning keys in first-seen batch order."""
    return dimensions.PRODUCT.build_from_history(
        read_table(spark, data_dir, "order_feed")
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after loading the staged batch.

    The dimension is unchanged if the batch has conflicting attributes for a new customer.
    Surrogate keys of purged customers are not reused while facts still reference them.
    """
    return _load_dimension(
        spark, data_dir, dimensions.CUSTOMER, read_table(spark, data_dir, FACT)
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after loading the staged batch."""
    return _load_dimension(spark, data_dir, dimensions.PRODUCT)


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after loading the staged batch."""
    return _load_dimension(spark, data_dir, dimensions.LOCATION)


def load_dim_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ship mode dimension after loading the staged batch."""
    return _load_dimension(spark, data_dir, dimensions.SHIP_MODE)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after loading the staged batch."""
    return _load_dimension(spark, data_dir, dimensions.DATE)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after loading staged lines whose dimension members already exist."""
    tables = [FACT, *(dimension.table for dimension in dimensions.LOOKUP_DIMENSIONS)]
    warehouse = sandbox.create_sandbox_copy(spark, data_dir, tables)
    load_facts(warehouse, read_table(spark, data_dir, STAGING))
    return _read_with_is_new_flag(warehouse, FACT)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch into the star schema and return the inserted order lines."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir)
    loading.load_batch(warehouse, read_table(spark, data_dir, STAGING))
    return order_lines(warehouse.additions())


def warehouse_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, accepting or rejecting each batch as a whole, and return the load log."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir)
    return loading.load_feed(warehouse, read_table(spark, data_dir, "order_feed"))


def warehouse_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's valid rows, quarantine the rest, and return each row's outcome."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir)
    feed = read_table(spark, data_dir, "order_feed")
    profile = quarantine.profile_feed(warehouse, feed)
    quarantine.load_with_quarantine(warehouse, feed, profile=profile)
    return quarantine.get_last_load_outcomes(warehouse, feed, profile)


def publish_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category-year view, then load the staged batch and read the view."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir)
    publishing.publish_category_year_view(warehouse)
    loading.load_batch(warehouse, read_table(spark, data_dir, STAGING))
    return warehouse.table(publishing.CATEGORY_YEAR_VIEW)


def publish_kpi_function(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[date, date]] = ACCEPTANCE_RANGES,
) -> DataFrame:
    """Publish the date-range function and call it from SQL for each of ``ranges``."""
    warehouse = sandbox.create_sandbox_view(
        spark, data_dir, [FACT, dimensions.DATE.table]
    )
    publishing.publish_date_range_function(warehouse)
    results = [
        publishing.call_date_range_function(warehouse, *bounds) for bounds in ranges
    ]
    return reduce(DataFrame.unionByName, results)


def layout_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fact table copy clustered by order date; return its sales by region and category."""
    return lay_out_fact(
        StarSchema.from_folder(spark, data_dir), resolve_output_folder(spark, output)
    )


def warehouse_live_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the live fact table; return each period's KPIs before and after the next load."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir)
    periods = read_table(spark, data_dir, "kpi_periods")

    def compute_kpis(phase: str) -> DataFrame:
        return by_date_range(warehouse.star(), periods).select(
            lit(phase).alias("phase"), "*"
        )

    recluster_live_fact(warehouse)
    kpis_before = materialize(compute_kpis("before_load"))
    loading.load_batch(warehouse, read_table(spark, data_dir, STAGING))
    return kpis_before.unionByName(compute_kpis("after_load"))


def warehouse_repair_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing dimension members and return the fact count and sales of every member."""
    warehouse = sandbox.create_sandbox_copy(spark, data_dir)
    repair.repair_orphans(warehouse)
    return repair.get_member_usage(warehouse)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each staging constraint per feed batch."""
    return count_violations(
        read_table(spark, data_dir, "order_feed"), STAGING_RULES, ["load_no"]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows for each foreign key."""
    return audits.count_orphaned_facts(StarSchema.from_folder(spark, data_dir))


def reconcile_staging_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged lines are new and which restate an existing fact row."""
    return audits.reconcile(
        read_table(spark, data_dir, STAGING), read_table(spark, data_dir, FACT)
    )


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting names or segments across the feed and the dimension."""
    customers = read_table(spark, data_dir, dimensions.CUSTOMER.table)
    return audits.find_customer_variants(
        read_table(spark, data_dir, "order_feed"), customers
    )


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged locations that are likely spelling variants of the same place."""
    locations = read_table(spark, data_dir, dimensions.LOCATION.table)
    return audits.find_location_variants(
        read_table(spark, data_dir, STAGING), locations
    )


def _load_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: dimensions.Dimension,
    facts: DataFrame | None = None,
) -> DataFrame:
    warehouse = sandbox.create_sandbox_copy(spark, data_dir, [dimension.table])
    lines = read_table(spark, data_dir, STAGING)
    max_keys = (
        None
        if facts is None
        else dimensions.get_max_surrogate_keys(warehouse.star().with_fact(facts))
    )
    try:
        dimensions.load_dimensions(warehouse, lines, [dimension], keys_in_use=max_keys)
    except dimensions.MemberConflictError as conflict:
        log.warning("Rejected the staged batch: %s", conflict)
    return _read_with_is_new_flag(warehouse, dimension.table)


def _read_with_is_new_flag(warehouse: Warehouse, table: str) -> DataFrame:
    is_new = col(LOADED_AT).isNotNull().alias("is_new")
    return warehouse.stored(table).select(*WAREHOUSE_SCHEMAS[table].names, is_new)
