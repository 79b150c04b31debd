"""Reports on the cost of discounts and their contribution to profit changes.

Amounts are summed exactly per discount rate before list prices are derived, so there is one
division per rate instead of one per order line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when, zeroifnull

from tillstar.functions.money import sales_and_profit, rollup_totals, total
from tillstar.warehouse.star import StarSchema

# Discounts above this threshold require manager approval.
APPROVAL_LIMIT = Decimal("0.20")

# List values at or below this threshold are too small to use as a denominator.
_MIN_LIST_VALUE = 1e-6


def cap_impact(star: StarSchema, limit: Decimal = APPROVAL_LIMIT) -> DataFrame:
    """Estimate sales and profit per sub-category with discounts capped at ``limit``.

    Quantities and costs are held constant, so profit changes by the same amount as sales. Lines
    with a discount of 1 or more have no derivable list price; they are left unchanged and counted
    as unpriced.
    """
    discount = col("discount")
    line_count = col("lines")
    is_capped = (discount > limit) & (discount < 1)
    uplift_rate = (discount - limit).cast("double") / (1 - discount).cast("double")
    profit_gain = col("profit_gain")
    return (
        star.fact.groupBy("product_key", "discount")
        .agg(count("*").alias("lines"), *sales_and_profit())
        .join(star.products, "product_key")
        .groupBy("category", "sub_category", "discount")
        .agg(F.sum(line_count).alias("lines"), *rollup_totals())
        .groupBy("category", "sub_category")
        .agg(
            F.sum(line_count).alias("num_order_lines"),
            _sum_if(is_capped, line_count).alias("num_capped_lines"),
            _sum_if(discount >= 1, line_count).alias("num_unpriced_lines"),
            *rollup_totals(),
            _sum_if(is_capped, col("total_sales") * uplift_rate).alias("profit_gain"),
        )
        .select(
            "category",
            "sub_category",
            *("num_order_lines", "num_capped_lines", "num_unpriced_lines"),
            *("total_sales", "total_profit"),
            (col("total_sales") + profit_gain).alias("sales_at_limit"),
            (col("total_profit") + profit_gain).alias("profit_at_limit"),
            profit_gain,
        )
    )


def profit_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's year-over-year profit change into four additive effects.

    ``volume_effect`` is prior-year profit times the category's sales growth rate at list price.
    ``discount_effect`` and ``cost_effect`` are the gains from lower discounts and costs as a share
    of list value, for products sold in both years. ``mix_effect`` is the residual.
    """
    sales = col("total_sales")
    list_value = col("list_value")
    prior_year = col("before")
    net_ratio = (
        when(col("discount") < 1, 1 - col("discount")).otherwise(1).cast("double")
    )
    product_years = (
        star.fact.join(star.order_dates, "order_date_key")
        .groupBy("product_key", "calendar_year", "discount")
        .agg(*sales_and_profit())
        .repartition("product_key")
        .groupBy("product_key", "calendar_year")
        .agg(F.sum(sales / net_ratio).alias("list_value"), *rollup_totals())
        .withColumns(
            {"discounts": list_value - sales, "costs": sales - col("total_profit")}
        )
    )
    has_baseline = prior_year["list_value"] > _MIN_LIST_VALUE
    growth_factor = list_value / prior_year["list_value"]

    def sum_savings(measure: str) -> Column:
        in_both_years = has_baseline & (list_value > _MIN_LIST_VALUE)
        return _sum_if(
            in_both_years, prior_year[measure] * growth_factor - col(measure)
        )

    category_years = (
        _with_prior_year(
            product_years, "product_key", "list_value", "discounts", "costs"
        )
        .join(star.products, "product_key")
        .groupBy("category", "calendar_year")
        .agg(
            total("total_profit").alias("total_profit"),
            F.sum(list_value).alias("list_value"),
            sum_savings("discounts").alias("discount_effect"),
            sum_savings("costs").alias("cost_effect"),
        )
    )
    change = col("total_profit") - prior_year["total_profit"]
    volume = when(
        has_baseline, prior_year["total_profit"] * (growth_factor - 1)
    ).otherwise(0.0)
    return (
        _with_prior_year(category_years, "category", "list_value", "total_profit")
        .dropna(subset="before")
        .select(
            "category",
            "calendar_year",
            prior_year["total_profit"].alias("prev_profit"),
            "total_profit",
            change.alias("profit_change"),
            volume.alias("volume_effect"),
            "discount_effect",
            "cost_effect",
            (change - volume - col("discount_effect") - col("cost_effect")).alias(
                "mix_effect"
            ),
        )
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return zeroifnull(F.sum(when(condition, value)))


def _with_prior_year(yearly_totals: DataFrame, key: str, *measures: str) -> DataFrame:
    """Add a ``before`` struct of each key's prior-year measures, null if that year is missing."""
    window = Window.partitionBy(key).orderBy("calendar_year")
    previous_row = lag(struct("calendar_year", *measures)).over(window)
    is_prior_year = previous_row["calendar_year"] == col("calendar_year") - 1
    return yearly_totals.withColumn("before", when(is_prior_year, previous_row))
