"""Profit and margin reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, when

from tillstar.functions.money import (
    avg_discount,
    discount_total,
    profit_margin_pct,
    sales_and_profit,
    rollup_totals,
)
from tillstar.warehouse.star import StarSchema


def region_category_profit(star: StarSchema) -> DataFrame:
    """Return sales and profit by region and product category, most profitable first."""
    return _by_region_and_category(star).orderBy(desc("total_profit"))


def region_category_sales(star: StarSchema) -> DataFrame:
    """Return unsorted sales by region and product category as control totals for the fact table."""
    return _by_region_and_category(star).drop("total_profit")


def profit_tier_counts(
    star: StarSchema, low_margin_max: Decimal | int = 20
) -> DataFrame:
    """Count order lines per category and profit tier: loss, up to ``low_margin_max``, or above."""
    tier = (
        when(col("profit") < 0, "Loss")
        .when(col("profit") <= low_margin_max, "Low Margin")
        .otherwise("Healthy Margin")
    )
    return (
        star.fact.groupBy("product_key", tier.alias("profit_tier"))
        .count()
        .join(star.products, "product_key")
        .groupBy("category", "profit_tier")
        .agg(F.sum("count").alias("num_order_lines"))
        .orderBy("category", "profit_tier")
    )


def subcategory_margin_tiers(
    star: StarSchema, thin_margin_pct: Decimal | int = 10
) -> DataFrame:
    """Return each sub-category's profit margin and margin tier, lowest margin first.

    Tiers are based on the unrounded margin. When sales are zero the margin is null, and so is the
    tier unless profit is negative.
    """
    margin = try_divide("total_profit", "total_sales")
    tier = (
        when(col("total_profit") < 0, "Loss-Making")
        .when(margin < Decimal(thin_margin_pct) / 100, "Thin Margin")
        .when(margin.isNotNull(), "Profitable")
    )
    return (
        star.by_product.join(star.products, "product_key")
        .groupBy("category", "sub_category")
        .agg(*rollup_totals())
        .select("*", profit_margin_pct(), tier.alias("margin_tier"))
        .orderBy("profit_margin_pct")
    )


def discount_by_outcome(star: StarSchema) -> DataFrame:
    """Return the mean discount for loss-making order lines and for all other lines."""
    outcome = when(col("is_loss"), "Loss-Making").otherwise("Profitable")
    return (
        star.fact.groupBy((col("profit") < 0).alias("is_loss"))
        .agg(count("*").alias("num_order_lines"), discount_total().alias("discounts"))
        .select(
            outcome.alias("order_outcome"),
            "num_order_lines",
            avg_discount("discounts", "num_order_lines"),
        )
    )


def _by_region_and_category(star: StarSchema) -> DataFrame:
    return (
        star.fact.join(star.locations, "location_key")
        .groupBy("product_key", "region")
        .agg(*sales_and_profit())
        .join(star.products, "product_key")
        .groupBy("region", "category")
        .agg(*rollup_totals())
    )
