"""Reports with one row per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide

from tillstar.schema import AMOUNT, LINE_COLUMNS, LINE_MEASURES
from tillstar.warehouse.star import StarSchema


def star_detail(star: StarSchema) -> DataFrame:
    """Return order lines denormalized with their descriptive dimension attributes."""
    return _join_dimensions(star).select(
        "sales_key",
        "order_id",
        "order_date",
        "customer_name",
        "segment",
        "product_name",
        "category",
        "sub_category",
        "city",
        "state",
        "ship_mode",
        *LINE_MEASURES,
    )


def order_lines(star: StarSchema) -> DataFrame:
    """Return fact rows in the full staging schema, with ``sales_key`` in place of ``row_id``."""
    columns = [col_name for col_name in LINE_COLUMNS if col_name != "row_id"]
    lines = _join_dimensions(star).join(star.ship_dates, "ship_date_key")
    return lines.select("sales_key", *columns)


def above_average_lines(star: StarSchema) -> DataFrame:
    """Return order lines whose sales exceed the exact mean across all lines.

    An amount exceeds the mean if and only if it exceeds the mean floored to the amount's scale.
    Comparing in the column's own type allows predicate pushdown to the Parquet scan.
    """
    mean = floor(try_divide(F.sum("sales"), count("*")), lit(AMOUNT.scale)).cast(AMOUNT)
    lines_above_mean = star.fact.filter(col("sales") > star.fact.agg(mean).scalar())
    return lines_above_mean.select("sales_key", "order_id", "sales")


def _join_dimensions(star: StarSchema) -> DataFrame:
    """Join facts to their dimensions, large dimensions first so any shuffled rows stay narrow."""
    star.find_hot_members()
    facts = star.join_customers(star.fact, "customer_id", "customer_name", "segment")
    return (
        star.join_products(
            facts, "product_id", "product_name", "category", "sub_category"
        )
        .join(star.locations, "location_key")
        .join(star.ship_modes, "ship_mode_key")
        .join(star.order_dates, "order_date_key")
    )
