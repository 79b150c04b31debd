"""Aggregations for the exploratory charts. Rows with a null grouping key are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, zeroifnull

from tillstar.cleaning.features import SALES_TIERS
from tillstar.exploration.statistics import box_statistics


def monthly_sales(cleaned: DataFrame) -> DataFrame:
    """Return total sales for each month with order lines, in chronological order."""
    return _sum_by(cleaned, "year_month", "sales").orderBy("year_month")


def category_sales_profit_long(cleaned: DataFrame) -> DataFrame:
    """Return sales and profit per category in long format, for a grouped bar chart."""
    wide_df = _sum_by(cleaned, "category", "sales", "profit").toDF(
        "category", "Sales", "Profit"
    )
    return wide_df.unpivot("category", ["Sales", "Profit"], "variable", "value")


def segment_profit_box(cleaned: DataFrame) -> DataFrame:
    """Return box plot statistics for order line profit by customer segment."""
    return box_statistics(cleaned, "segment", "profit")


def ship_mode_duration(cleaned: DataFrame) -> DataFrame:
    """Return the average number of days from order to shipment by ship mode."""
    return _mean_by(cleaned, "ship_mode", "shipping_duration")


def sales_tier_counts(cleaned: DataFrame) -> DataFrame:
    """Count order lines per sales tier, including empty tiers."""
    counts = [
        count_if(col("sales_category") == tier).alias(tier) for tier in SALES_TIERS
    ]
    return cleaned.agg(*counts).unpivot(
        [], list(SALES_TIERS), "sales_category", "num_order_lines"
    )


def discount_profit_curve(cleaned: DataFrame) -> DataFrame:
    """Return average order line profit per distinct discount, sorted by ascending discount."""
    return _mean_by(cleaned.dropna(subset="profit"), "discount", "profit").orderBy(
        "discount"
    )


def top_states(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` states by sales, breaking ties by ascending state name."""
    return _sum_by(cleaned, "state", "sales").orderBy(desc("sales"), "state").limit(n)


def subcategory_profit(cleaned: DataFrame) -> DataFrame:
    """Return total profit per sub-category, sorted by ascending profit."""
    return _sum_by(cleaned, "sub_category", "profit").orderBy("profit")


def region_margin(cleaned: DataFrame) -> DataFrame:
    """Return the unweighted average margin per region, so every order line counts equally."""
    return _mean_by(cleaned, "region", "profit_margin")


def _sum_by(cleaned: DataFrame, group_col: str, *measures: str) -> DataFrame:
    sums = [zeroifnull(F.sum(measure)).alias(measure) for measure in measures]
    return cleaned.dropna(subset=group_col).groupBy(group_col).agg(*sums)


def _mean_by(cleaned: DataFrame, group_col: str, measure: str) -> DataFrame:
    return (
        cleaned.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(avg(measure).alias(f"avg_{measure}"))
    )
