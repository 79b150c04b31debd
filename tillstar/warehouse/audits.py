"""Audits for data quality issues that insert-only loads without key constraints do not detect."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    rtrim,
    struct,
    when,
)

from tillstar.functions.columns import all_of
from tillstar.functions.dates import date_key
from tillstar.operators.constraints import count_orphans
from tillstar.operators.groups import with_group_aggregates
from tillstar.operators.joins import prefilter_by_keys
from tillstar.schema import LINE_MEASURES, STAR_SCHEMAS
from tillstar.storage import materialize
from tillstar.warehouse.dimensions import CUSTOMER, LOCATION, LOOKUP_DIMENSIONS
from tillstar.warehouse.star import StarSchema


def count_orphaned_facts(star: StarSchema) -> DataFrame:
    """Count orphaned rows and key values for each of the fact table's six foreign keys."""
    date_keys_df = star.dates.select("date_key")
    parent_tables = {"order_date_key": date_keys_df, "ship_date_key": date_keys_df} | {
        dimension.key: star.table(dimension.table).select(dimension.key)
        for dimension in LOOKUP_DIMENSIONS
    }
    return count_orphans(star.fact, parent_tables).withColumnRenamed(
        "rows", "fact_rows"
    )


def build_growth_report(before: StarSchema, after: StarSchema) -> DataFrame:
    """Count each table's rows before and after a load. ``distinct_keys`` reveals any duplicates."""

    def compare_row_counts(table_name: str) -> DataFrame:
        primary_key = STAR_SCHEMAS[table_name].names[0]
        agg_exprs = count("*").alias("rows"), count_distinct(primary_key).alias("keys")
        counts_df = after.table(table_name).agg(*agg_exprs)
        return counts_df.select(
            lit(table_name).alias("table_name"),
            before.table(table_name).agg(count("*")).scalar().alias("rows_before"),
            col("rows").alias("rows_after"),
            col("keys").alias("distinct_keys"),
        )

    return reduce(DataFrame.unionByName, map(compare_row_counts, STAR_SCHEMAS))


def reconcile(lines_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Classify staged lines against the facts as ``new``, ``same`` or ``changed``, with deltas.

    Loads keep the existing version of a changed line, so these restatements would be lost.
    Dimension members are not compared.
    """
    compare_cols = ["order_id", "order_date_key", "ship_date_key", *LINE_MEASURES]
    staged_df = lines_df.withColumns(
        {
            "sales_key": col("row_id"),
            "order_date_key": date_key("order_date"),
            "ship_date_key": date_key("ship_date"),
        }
    )
    existing_df = prefilter_by_keys(fact_df, staged_df, ["sales_key"]).select(
        "sales_key", struct(*compare_cols).alias("stored")
    )
    is_unchanged = all_of(col(name) == col("stored")[name] for name in compare_cols)
    status = (
        when(col("stored").isNull(), "new")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return staged_df.join(existing_df, "sales_key", "left").select(
        "row_id",
        status.alias("status"),
        (col("sales") - col("stored.sales")).alias("sales_change"),
        (col("quantity").cast("bigint") - col("stored.quantity")).alias(
            "quantity_change"
        ),
        (col("profit") - col("stored.profit")).alias("profit_change"),
    )


def find_customer_variants(feed: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return all variants of customers with conflicting attributes across the dimension and feed."""
    customer_cols = [*CUSTOMER.natural_key, *CUSTOMER.attributes]
    variants_df = (
        feed.select(*customer_cols, "load_no")
        .dropna(subset=customer_cols)
        .unionByName(customers_df, allowMissingColumns=True)
        .groupBy(*customer_cols)
        .agg(
            (count(CUSTOMER.key) > 0).alias("is_stored"),
            count_if(col(CUSTOMER.key).isNull()).alias("feed_rows"),
            F.min("load_no").alias("first_load_no"),
        )
    )
    variant_counts_df = with_group_aggregates(
        materialize(variants_df),
        CUSTOMER.natural_key,
        CUSTOMER.attributes,
        variants=(F.sum, lit(1)),
    )
    return variant_counts_df.filter(col("variants") > 1).drop("variants")


def find_location_variants(lines_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return stored and staged locations that differ only in case or trailing spaces.

    They are separate dimension members here, but a database whose collation ignores case and
    trailing spaces would merge them.
    """
    key_cols = LOCATION.natural_key
    variants_df = (
        lines_df.select(*key_cols)
        .unionByName(locations_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max(LOCATION.key).alias(LOCATION.key),
            count_if(col(LOCATION.key).isNull()).alias("staged_lines"),
        )
        .withColumn(
            "place", struct(*(rtrim(lower(name)).alias(name) for name in key_cols))
        )
    )
    variant_counts_df = with_group_aggregates(
        variants_df, ["place"], key_cols, group_size=(F.sum, lit(1))
    )
    return variant_counts_df.filter(col("group_size") > 1).drop("place")
