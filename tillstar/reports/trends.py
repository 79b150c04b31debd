"""Time-series reports on sales, profit and shipping.

Every window runs over monthly or daily aggregates, so its size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from tillstar.functions.columns import explode_records
from tillstar.functions.money import (
    TOTAL_TYPE,
    growth_pct,
    sum_line_amounts,
    rollup_totals,
    total,
)
from tillstar.warehouse.star import StarSchema


def yearly_trend(star: StarSchema) -> DataFrame:
    """Return sales and profit per order year, sorted by year."""
    return (
        star.by_month.groupBy("calendar_year")
        .agg(*rollup_totals())
        .orderBy("calendar_year")
    )


def top_months(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top ``n`` months by sales across all years, including ties."""
    rank = F.rank().over(Window.orderBy(desc("total_sales")))
    return (
        star.by_month.select(
            "calendar_year", "month_name", "total_sales", rank.alias("sales_rank")
        )
        .filter(col("sales_rank") <= n)
        .orderBy("sales_rank")
    )


def monthly_growth(star: StarSchema) -> DataFrame:
    """Return each month's sales growth over the previous month with sales, sorted by month."""
    return (
        _with_growth(star.by_month)
        .orderBy("year_month")
        .select(
            "calendar_year",
            "month_name",
            "total_sales",
            "prev_month_sales",
            "mom_growth_pct",
        )
    )


def product_monthly_growth(star: StarSchema) -> DataFrame:
    """Return monthly sales growth per product ID, relative to its previous month with sales."""
    monthly_sales = (
        star.fact.join(star.order_dates, "order_date_key")
        .groupBy("product_key", "year_month")
        .agg(sum_line_amounts("sales").alias("sales"))
        .join(star.products, "product_key")
        .groupBy("product_id", "year_month")
        .agg(total("sales").alias("total_sales"))
    )
    return _with_growth(monthly_sales, "product_id")


def shipping_backlog(star: StarSchema) -> DataFrame:
    """Return daily counts of ordered, shipped and open order lines per ship mode.

    Each line produces an order event and a ship event instead of one row per open day. The
    backlog is the running total of these events. Lines with a ship date before their order date
    are excluded.
    """
    shipments = (
        star.fact.groupBy("ship_mode_key", "order_date_key", "ship_date_key")
        .agg(count("*").alias("lines"), sum_line_amounts("sales").alias("sales"))
        .join(star.ship_modes, "ship_mode_key")
        .join(star.order_dates, "order_date_key")
        .join(star.ship_dates, "ship_date_key")
        .filter(col("ship_date") >= col("order_date"))
    )
    lines, sales = col("lines"), col("sales")
    order_event = {
        "day": col("order_date"),
        "ordered": lines,
        "shipped": 0,
        "change": sales,
    }
    ship_event = {
        "day": col("ship_date"),
        "ordered": 0,
        "shipped": lines,
        "change": -sales,
    }
    daily_totals = (
        shipments.select("ship_mode", explode_records([order_event, ship_event]))
        .groupBy("ship_mode", "day")
        .agg(*(F.sum(name).alias(name) for name in ("ordered", "shipped", "change")))
    )
    window = Window.partitionBy("ship_mode").orderBy("day")
    balances = daily_totals.withColumns(
        {
            "lines_open": F.sum(col("ordered") - col("shipped")).over(window),
            "sales_open": F.sum("change").over(window).cast(TOTAL_TYPE),
            "holds_until": coalesce(date_sub(lead("day").over(window), 1), "day"),
        }
    )
    is_event_day = col("calendar_day") == col("day")
    return balances.withColumn(
        "calendar_day", explode(sequence("day", "holds_until"))
    ).select(
        "ship_mode",
        "calendar_day",
        when(is_event_day, col("ordered")).otherwise(0).alias("lines_ordered"),
        when(is_event_day, col("shipped")).otherwise(0).alias("lines_shipped"),
        "lines_open",
        "sales_open",
    )


def _with_growth(monthly_sales: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("year_month")
    return monthly_sales.withColumns(
        {
            "prev_month": lag("year_month").over(window),
            "prev_month_sales": lag("total_sales").over(window),
        }
    ).withColumn("mom_growth_pct", growth_pct("total_sales", "prev_month_sales"))
