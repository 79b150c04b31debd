"""Warehouse KPIs by category and year, by date range, and as a cube with all subtotals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sequence,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tillstar.functions.money import (
    avg_order_value,
    sum_line_amounts,
    profit_margin_pct,
    sales_and_profit,
    rollup_totals,
    total,
)
from tillstar.operators.cubes import count_distinct_cube
from tillstar.operators.groups import sketch_salt
from tillstar.storage import materialize
from tillstar.warehouse.star import StarSchema

# Written in SQL so this report and the published view share one definition. Expects fact rows
# already enriched with product category and order year.
CATEGORY_YEAR_KPIS = """
SELECT category,
       calendar_year,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity) AS total_units_sold,
       sum(sales) AS total_sales,
       sum(profit) AS total_profit,
       CAST(round(try_divide(sum(profit), sum(sales)), 4) * 100 AS DECIMAL(20, 2))
         AS profit_margin_pct,
       CAST(sum(CAST(discount AS DECIMAL(8, 2))) / count(*) AS DECIMAL(6, 3)) AS avg_discount
FROM {facts}
GROUP BY category, calendar_year
"""

ROLLUP_DIMENSIONS = ("region", "category", "segment", "calendar_year")

# 2^14 registers: at most 16 KB per HyperLogLog (HLL) sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def by_category_and_year(star: StarSchema) -> DataFrame:
    """Return orders, units, sales, profit, margin and mean discount per category and order year."""
    facts = star.join_products(star.fact, "category").join(
        star.order_dates, "order_date_key"
    )
    return facts.sparkSession.sql(CATEGORY_YEAR_KPIS, facts=facts)


def for_date_range(star: StarSchema, start_date: date, end_date: date) -> DataFrame:
    """Compute KPIs for one inclusive order date range without scanning other dates."""
    facts = star.ordered_between(start_date, end_date).fact
    return (
        facts.join(star.order_dates, "order_date_key", "left_semi")
        .agg(
            lit(start_date.isoformat()).cast("date").alias("period_start"),
            lit(end_date.isoformat()).cast("date").alias("period_end"),
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_key").alias("total_customers"),
            *sales_and_profit(),
        )
        .select("*", profit_margin_pct(), avg_order_value())
    )


def by_date_range(star: StarSchema, periods: DataFrame) -> DataFrame:
    """Compute exact KPIs for each inclusive ``(period_id, start_date, end_date)`` range.

    Each order or customer is counted once per range, on its first active date in that range: the
    one whose previous active date is null or before the range. This allows the fact table to be
    pre-aggregated by ``(order_date, previous_date)`` for any set of ranges, instead of duplicating
    fact rows for every matching range.

    Ranges that are empty, reversed or missing a bound have zero counts and null amounts.
    """
    period_days = _join_days_to_periods(star.order_dates, periods)
    # Small enough to broadcast: at most one row per calendar day.
    requested_days = period_days.select("order_date_key", "order_date").distinct()
    facts = star.partitions_of(requested_days).join(
        broadcast(requested_days), "order_date_key"
    )
    order_totals = (
        _with_previous_day(
            facts.groupBy("order_id", "order_date").agg(*sales_and_profit())
        )
        .groupBy("order_date", "previous_date")
        .agg(count("*").alias("orders"), *rollup_totals())
    )
    customer_counts = (
        _with_previous_day(facts.select("customer_key", "order_date").distinct())
        .groupBy("order_date", "previous_date")
        .agg(count("*").alias("customers"))
    )
    is_first_seen = col("previous_date").isNull() | (
        col("previous_date") < col("start_date")
    )
    period_totals = (
        order_totals.unionByName(customer_counts, allowMissingColumns=True)
        .join(period_days, "order_date")
        .groupBy("period_id")
        .agg(
            F.sum(when(is_first_seen, col("orders"))).alias("orders"),
            F.sum(when(is_first_seen, col("customers"))).alias("customers"),
            *rollup_totals(),
        )
    )
    return periods.join(period_totals, "period_id", "left").select(
        "period_id",
        col("start_date").alias("period_start"),
        col("end_date").alias("period_end"),
        zeroifnull("orders").alias("total_orders"),
        zeroifnull("customers").alias("total_customers"),
        "total_sales",
        "total_profit",
        profit_margin_pct(),
        avg_order_value("orders"),
    )


def daily_summaries(star: StarSchema) -> DataFrame:
    """Aggregate the fact table to one bounded-size row per order date.

    Each row holds the line count, total sales, and HLL sketches of orders and customers.
    """
    return (
        star.fact.withColumn("salt", sketch_salt(star.fact))
        .groupBy("order_date_key", "salt")
        .agg(
            count("*").alias("num_order_lines"),
            sum_line_amounts("sales").alias("total_sales"),
            # Hash the order ID first because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64("order_id"), SKETCH_PRECISION).alias("orders"),
            hll_sketch_agg("customer_key", SKETCH_PRECISION).alias("customers"),
        )
        .groupBy("order_date_key")
        .agg(
            F.sum("num_order_lines").alias("num_order_lines"),
            total("total_sales").alias("total_sales"),
            *(
                hll_union_agg(col_name).alias(col_name)
                for col_name in ("orders", "customers")
            ),
        )
        .join(star.order_dates, "order_date_key")
        .select("order_date", "num_order_lines", "total_sales", "orders", "customers")
    )


def approx_by_date_range(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute KPIs per date range using only the daily summaries.

    Line counts and sales are exact; distinct order and customer counts are HLL estimates.
    """
    period_totals = (
        _join_days_to_periods(summaries, periods)
        .groupBy("period_id")
        .agg(
            F.sum("num_order_lines").alias("lines"),
            total("total_sales").alias("total_sales"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )
    return periods.join(period_totals, "period_id", "left").select(
        "period_id",
        zeroifnull("lines").alias("num_order_lines"),
        "total_sales",
        zeroifnull("orders").alias("approx_orders"),
        zeroifnull("customers").alias("approx_customers"),
    )


def rollup(star: StarSchema) -> DataFrame:
    """Build a KPI cube over region, category, segment and year; a null dimension marks a subtotal.

    A plain cube with two exact distinct counts would aggregate and shuffle each fact row 48 times.
    Instead, facts are pre-aggregated per order and customer at the cube's finest grain. Amounts are
    rolled up from there, and each order and customer is reduced to its distinct cube cells before
    counting.
    """
    facts = star.join_products(star.fact, "category").join(
        star.locations, "location_key"
    )
    pre_aggregated = (
        facts.join(star.order_dates, "order_date_key")
        .groupBy("order_id", "customer_key", "region", "category", "calendar_year")
        .agg(*sales_and_profit())
    )
    order_cells = materialize(star.join_customers(pre_aggregated, "segment"))
    cell_totals = order_cells.groupBy(*ROLLUP_DIMENSIONS).agg(*rollup_totals())
    orders = count_distinct_cube(order_cells, ROLLUP_DIMENSIONS, "order_id", "orders")
    customers = count_distinct_cube(
        order_cells, ROLLUP_DIMENSIONS, "customer_key", "customers"
    )
    return (
        cell_totals.cube(*ROLLUP_DIMENSIONS)
        .agg(*rollup_totals())
        .unionByName(orders, allowMissingColumns=True)
        .unionByName(customers, allowMissingColumns=True)
        .groupBy(*ROLLUP_DIMENSIONS)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("customers").alias("total_customers"),
            *rollup_totals(),
        )
        .select("*", profit_margin_pct(), avg_order_value())
    )


def _join_days_to_periods(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each ``order_date`` to the periods that contain it, using an equi-join on year."""
    period_years = periods.filter(col("start_date") <= col("end_date")).withColumn(
        "period_year", explode(sequence(year("start_date"), year("end_date")))
    )
    return days.join(period_years, year("order_date") == col("period_year")).filter(
        col("order_date").between(col("start_date"), col("end_date"))
    )


def _with_previous_day(active_days: DataFrame) -> DataFrame:
    """Add each entity's previous active date as ``previous_date``.

    The input must have the entity key as its first column and one row per entity and date.
    """
    window = Window.partitionBy(active_days.columns[0]).orderBy("order_date")
    return active_days.withColumn("previous_date", lag("order_date").over(window))
