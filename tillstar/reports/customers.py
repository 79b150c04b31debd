"""Who buys, how much and how often. Customers are told apart by key, so namesakes stay apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tillstar.functions.dates import months_apart
from tillstar.functions.money import (
    TOTAL_TYPE,
    avg_order_value,
    sum_line_amounts,
    percent,
    total,
)
from tillstar.operators.groups import with_group_aggregates
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import with_running_totals
from tillstar.storage import materialize
from tillstar.warehouse.star import StarSchema


def customers_above_segment(star: StarSchema) -> DataFrame:
    """The customers whose total profit beats the mean total of the buyers in their segment."""
    buyers = star.by_customer.join(star.customers, "customer_key").select(
        "customer_key",
        "customer_name",
        "segment",
        col("total_profit").alias("customer_profit"),
    )
    compared = with_group_aggregates(
        materialize(buyers),
        ["segment"],
        spread_by=["customer_key"],
        segment_profit=(F.sum, "customer_profit"),
        segment_size=(F.sum, lit(1)),
    )
    # Multiplying out keeps the mean unrounded; 16 digits leave the product all its decimals.
    scaled_profit = col("customer_profit") * col("segment_size").cast(
        DecimalType(16, 0)
    )
    return compared.filter(scaled_profit > col("segment_profit")).select(
        "customer_name", "segment", "customer_profit"
    )


def customer_order_counts(star: StarSchema) -> DataFrame:
    """Every customer with the number of their distinct orders, none included, most first."""
    return (
        star.customers.join(star.by_customer, "customer_key", "left").select(
            "customer_name", "segment", zeroifnull("order_count").alias("order_count")
        )
        # Most customers share a few counts; the key lets the sort spread each count over tasks.
        .orderBy(desc("order_count"), "customer_key")
    )


def top_customers(star: StarSchema, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders with their rank. Ties at the cut go to the lower customer id."""
    leaders = (
        star.by_customer.join(star.customers, "customer_key")
        .orderBy(desc("total_sales"), "customer_id")
        .limit(n)
    )
    return leaders.select(
        "customer_name",
        "segment",
        col("total_sales").alias("total_spend"),
        rank().over(Window.orderBy(desc("total_sales"))).alias("spend_rank"),
    ).orderBy("spend_rank")


def repeat_customers(star: StarSchema) -> DataFrame:
    """How many buyers ordered once and how many came back."""
    kind = when(col("order_count") > 1, "Repeat Customer").otherwise(
        "One-Time Customer"
    )
    return (
        star.by_customer.join(star.customers, "customer_key", "left_semi")
        .groupBy(kind.alias("customer_type"))
        .agg(count("*").alias("num_customers"))
    )


def segment_order_value(star: StarSchema) -> DataFrame:
    """Buyers, orders, sales and sales per order of each segment, highest sales first."""
    orders = star.fact.groupBy("customer_key", "order_id").agg(
        sum_line_amounts("sales").alias("sales")
    )
    return (
        star.join_customers(orders, "segment")
        .groupBy("segment")
        .agg(
            count_distinct("customer_key").alias("num_customers"),
            count_distinct("order_id").alias("num_orders"),
            total("sales").alias("total_sales"),
        )
        .select("*", avg_order_value("num_orders"))
        .orderBy(desc("total_sales"))
    )


def spend_concentration(star: StarSchema) -> DataFrame:
    """Every buyer's rank by spend, and the revenue of all who spent at least as much.

    Ranks and running sums are worked out per distinct amount, so tied customers share both.
    """
    buyers = materialize(
        star.by_customer.join(star.customers, "customer_key").select(
            "customer_id", "segment", col("total_sales").alias("total_spend")
        )
    )
    levels = buyers.groupBy("total_spend").agg(
        count("*").alias("buyers"), total("total_spend").alias("spend")
    )
    cumulative_spend = col("running_spend").cast(TOTAL_TYPE)
    ranked = with_running_totals(
        levels, desc("total_spend"), ["buyers", "spend"]
    ).select(
        "total_spend",
        (col("running_buyers") - col("buyers") + 1).alias("spend_rank"),
        cumulative_spend.alias("cumulative_spend"),
        percent(cumulative_spend, col("overall_spend").cast(TOTAL_TYPE)).alias(
            "cumulative_pct"
        ),
    )
    placed = lookup_join(buyers, ranked, ["total_spend"], spread_by=["customer_id"])
    return placed.select("customer_id", "segment", *ranked.columns)


def cohort_retention(star: StarSchema) -> DataFrame:
    """How many customers of each first-order month buy again in each later month.

    Both windows see one row per month of a customer or cohort, so the calendar bounds them.
    """
    active_months = (
        star.fact.join(star.order_dates, "order_date_key")
        .select("customer_key", "year_month")
        .distinct()
        .withColumn(
            "cohort_month", F.min("year_month").over(Window.partitionBy("customer_key"))
        )
        .join(star.customers, "customer_key")
    )
    active = active_months.groupBy(
        "cohort_month", months_apart("cohort_month", "year_month").alias("months_since")
    ).agg(count("*").alias("active_customers"))
    # The whole cohort is active in its first month, so no later month can be larger.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention = percent(col("active_customers").cast(TOTAL_TYPE), "cohort_size")
    return active.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention.cast(DecimalType(5, 2)).alias("retention_pct"),
    )
