"""Entry points that run the business reports against the star schema in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import (
    customers,
    discounting,
    kpis,
    lines,
    products,
    profitability,
    trends,
)
from tillstar.sources.tables import read_table
from tillstar.storage import resolve_output_folder, write_table
from tillstar.warehouse.star import StarSchema


def kpi_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, sales, profit, margin and mean discount per category and order year."""
    return kpis.by_category_and_year(StarSchema.from_folder(spark, data_dir))


def kpi_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs for each date range in ``kpi_periods``."""
    periods = read_table(spark, data_dir, "kpi_periods")
    return kpis.by_date_range(StarSchema.from_folder(spark, data_dir), periods)


def approx_distinct_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily summaries and compute approximate KPIs for ``kpi_periods`` from them."""
    summaries = kpis.daily_summaries(StarSchema.from_folder(spark, data_dir))
    stored = write_table(
        summaries, resolve_output_folder(spark, output_dir), "daily_summaries"
    )
    return kpis.approx_by_date_range(stored, read_table(spark, data_dir, "kpi_periods"))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard KPIs by region, category, segment and year, with all subtotals."""
    return kpis.rollup(StarSchema.from_folder(spark, data_dir))


def star_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines denormalized with their descriptive dimension attributes."""
    return lines.star_detail(StarSchema.from_folder(spark, data_dir))


def above_average_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with above-average sales."""
    return lines.above_average_lines(StarSchema.from_folder(spark, data_dir))


def region_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit by region and category, most profitable first."""
    return profitability.region_category_profit(StarSchema.from_folder(spark, data_dir))


def region_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region and category."""
    return profitability.region_category_sales(StarSchema.from_folder(spark, data_dir))


def profit_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per category and profit tier."""
    return profitability.profit_tier_counts(StarSchema.from_folder(spark, data_dir))


def subcategory_margin_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's profit margin and margin tier, lowest margin first."""
    return profitability.subcategory_margin_tiers(
        StarSchema.from_folder(spark, data_dir)
    )


def discount_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean discount for loss-making order lines and for all other lines."""
    return profitability.discount_by_outcome(StarSchema.from_folder(spark, data_dir))


def customers_above_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total profit exceeds their segment's average."""
    return customers.customers_above_segment(StarSchema.from_folder(spark, data_dir))


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per customer."""
    return customers.customer_order_counts(StarSchema.from_folder(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend."""
    return customers.top_customers(StarSchema.from_folder(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat customers."""
    return customers.repeat_customers(StarSchema.from_folder(spark, data_dir))


def segment_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer segment."""
    return customers.segment_order_value(StarSchema.from_folder(spark, data_dir))


def customer_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with orders by spend and add their cumulative share of revenue."""
    return customers.spend_concentration(StarSchema.from_folder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(StarSchema.from_folder(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue."""
    return products.top_products(StarSchema.from_folder(spark, data_dir))


def top_products_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue per state and order year."""
    return products.top_products_by_state_year(StarSchema.from_folder(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and relisted products, and add each group's total revenue."""
    return products.identity_groups(StarSchema.from_folder(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit by year."""
    return trends.yearly_trend(StarSchema.from_folder(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five months by sales."""
    return trends.top_months(StarSchema.from_folder(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth."""
    return trends.monthly_growth(StarSchema.from_folder(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth per product ID."""
    return trends.product_monthly_growth(StarSchema.from_folder(spark, data_dir))


def daily_shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped order lines per ship mode."""
    return trends.shipping_backlog(StarSchema.from_folder(spark, data_dir))


def discount_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales and profit per sub-category with discounts capped at the approval limit."""
    return discounting.cap_impact(StarSchema.from_folder(spark, data_dir))


def profit_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly profit change into volume, discount, cost and mix."""
    return discounting.profit_bridge(StarSchema.from_folder(spark, data_dir))
