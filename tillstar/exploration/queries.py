"""Exploratory queries on the order sheet in a data directory.

Each query applies only the cleaning steps it needs; results match those on the fully cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.orders import CAPPED_COLUMNS, prepare_capped_lines, clean_orders
from tillstar.exploration import charts, correlation, statistics
from tillstar.sources.tables import read_order_sheet


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, range and quartiles of the six measures."""
    return statistics.summary_statistics(_lines(spark, data_dir, *CAPPED_COLUMNS))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six KPIs, formatted for display."""
    return statistics.kpi_summary(_lines(spark, data_dir, *CAPPED_COLUMNS))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson correlations of the six measures."""
    return correlation.correlation_matrix(_lines(spark, data_dir, *CAPPED_COLUMNS))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month."""
    return charts.monthly_sales(_lines(spark, data_dir, "sales"))


def category_sales_profit_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per category in long format."""
    return charts.category_sales_profit_long(_lines(spark, data_dir, *CAPPED_COLUMNS))


def segment_profit_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for order line profit by segment."""
    return charts.segment_profit_box(_lines(spark, data_dir, "profit"))


def approx_segment_profit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of uncapped order line profit by segment in a single scan."""
    return statistics.approx_quartiles(
        read_order_sheet(spark, data_dir), "segment", "profit"
    )


def ship_mode_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average shipping duration per ship mode."""
    return charts.ship_mode_duration(_lines(spark, data_dir))


def sales_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per sales tier."""
    return charts.sales_tier_counts(clean_orders(read_order_sheet(spark, data_dir)))


def discount_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order line profit per distinct discount."""
    return charts.discount_profit_curve(_lines(spark, data_dir, "profit"))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by sales."""
    return charts.top_states(_lines(spark, data_dir, "sales"))


def subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per sub-category, sorted by ascending profit."""
    return charts.subcategory_profit(_lines(spark, data_dir, "profit"))


def region_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted average order line margin per region."""
    return charts.region_margin(_lines(spark, data_dir, *CAPPED_COLUMNS))


def _lines(spark: SparkSession, data_dir: str, *capped_cols: str) -> DataFrame:
    return prepare_capped_lines(read_order_sheet(spark, data_dir), capped_cols)
