"""Jobs that generate a set of reports from a single snapshot of the data.

Each report is written in full to its own subfolder of ``output``, overwriting any earlier or
partial output. The returned manifest is computed from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillstar.cleaning.profiling import profile
from tillstar.exploration import charts, correlation, statistics
from tillstar.functions.money import TOTAL_TYPE, total
from tillstar.plans.clean_orders import clean_table
from tillstar.reports import customers, kpis, lines, products, profitability, trends
from tillstar.session import map_concurrently
from tillstar.storage import write_table, write_tables
from tillstar.warehouse.star import StarSchema

WAREHOUSE_REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "kpi_category_year": kpis.by_category_and_year,
    "star_detail": lines.star_detail,
    "region_category_profit": profitability.region_category_profit,
    "profit_tier_counts": profitability.profit_tier_counts,
    "above_average_lines": lines.above_average_lines,
    "customers_above_segment": customers.customers_above_segment,
    "top_products": products.top_products,
    "customer_order_counts": customers.customer_order_counts,
    "top_months": trends.top_months,
    "top_customers": customers.top_customers,
    "subcategory_margin_tiers": profitability.subcategory_margin_tiers,
    "discount_by_outcome": profitability.discount_by_outcome,
    "repeat_customers": customers.repeat_customers,
    "segment_order_value": customers.segment_order_value,
    "yearly_trend": trends.yearly_trend,
    "monthly_growth": trends.monthly_growth,
}

EXPLORATION_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary_statistics": statistics.summary_statistics,
    "kpi_summary": statistics.kpi_summary,
    "correlation_matrix": correlation.correlation_matrix,
    "monthly_sales": charts.monthly_sales,
    "category_sales_profit_long": charts.category_sales_profit_long,
    "segment_profit_box": charts.segment_profit_box,
    "ship_mode_duration": charts.ship_mode_duration,
    "sales_tier_counts": charts.sales_tier_counts,
    "discount_profit_curve": charts.discount_profit_curve,
    "top_states": charts.top_states,
    "subcategory_profit": charts.subcategory_profit,
    "region_margin": charts.region_margin,
}

_SALES_COLUMNS = ("sales", "total_sales", "total_revenue", "total_spend")
_CONTROL_COLUMNS = {
    "profile_columns": "missing_count",
    "monthly_sales": "sales",
    "sales_tier_counts": "num_order_lines",
    "top_states": "sales",
    "subcategory_profit": "profit",
}


def run_warehouse_reports(star: StarSchema, output: str) -> DataFrame:
    """Write the KPI table and the business reports; return their row counts and sales totals.

    Pass ``Warehouse.snapshot()`` if loads may run concurrently. Nine of the reports are built from
    three shared aggregates instead of each scanning the fact table.
    """
    star = star.with_stored_totals()
    reports = write_tables(
        {name: build(star) for name, build in WAREHOUSE_REPORTS.items()}, output
    )

    def build_sales_total(name: str) -> Column:
        sales_cols = [
            column for column in reports[name].columns if column in _SALES_COLUMNS
        ]
        return (
            total(sales_cols[0]) if sales_cols else lit(None).cast(TOTAL_TYPE)
        ).alias("sales_total")

    return _build_manifest(reports, build_sales_total)


def run_exploration(
    sheet: DataFrame, output: str, date_format: str | None = None
) -> DataFrame:
    """Profile a sheet, clean it once, and write all analyses; return row counts and control totals."""
    cleaned = clean_table(sheet, output, date_format=date_format)

    def write_report(name: str) -> DataFrame:
        report = (
            profile(sheet)
            if name == "profile_columns"
            else EXPLORATION_REPORTS[name](cleaned)
        )
        return write_table(report, output, name)

    def build_control_total(name: str) -> Column:
        control_total = (
            F.sum(_CONTROL_COLUMNS[name]) if name in _CONTROL_COLUMNS else lit(None)
        )
        return control_total.cast("double").alias("control_total")

    names = ["profile_columns", *EXPLORATION_REPORTS]
    reports = map_concurrently(sheet.sparkSession, write_report, names)
    return _build_manifest(dict(zip(names, reports, strict=True)), build_control_total)


def _build_manifest(
    reports: Mapping[str, DataFrame], build_total: Callable[[str], Column]
) -> DataFrame:
    entries = [
        report.agg(
            lit(name).alias("report"), count("*").alias("row_count"), build_total(name)
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, entries)
