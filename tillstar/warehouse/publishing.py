"""Publish KPIs as SQL views and functions. They are not materialized, so results stay current."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillstar.functions.columns import quoted
from tillstar.reports.kpis import CATEGORY_YEAR_KPIS
from tillstar.schema import FACT
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.star import ORDER_MONTH

CATEGORY_YEAR_VIEW = "kpi_category_year"
DATE_RANGE_FUNCTION = "kpi_date_range"

# Filter on the fact table's own columns to prune partitions and row groups. The parameters are
# selected in the outer query because Spark does not allow them alongside an aggregate.
DATE_RANGE_KPIS = """
SELECT start_date AS period_start,
       end_date AS period_end,
       total_orders,
       total_customers,
       total_sales,
       total_profit,
       CAST(round(try_divide(total_profit, total_sales), 4) * 100 AS DECIMAL(20, 2))
         AS profit_margin_pct,
       CAST(try_divide(total_sales, total_orders) AS DECIMAL(20, 2)) AS avg_order_value
FROM (
  SELECT count(DISTINCT f.order_id) AS total_orders,
         count(DISTINCT f.customer_key) AS total_customers,
         sum(f.sales) AS total_sales,
         sum(f.profit) AS total_profit
  FROM {fact} AS f
  LEFT SEMI JOIN {dates} AS d ON d.date_key = f.order_date_key
  WHERE f.order_year >= year(start_date)
    AND f.order_year <= year(end_date){months}
    AND f.order_date_key >= year(start_date) * 10000L + month(start_date) * 100 + day(start_date)
    AND f.order_date_key <= year(end_date) * 10000L + month(end_date) * 100 + day(end_date)
)
"""

_MONTH_PARTITION_FILTER = """
    AND f.order_month_key >= year(start_date) * 100 + month(start_date)
    AND f.order_month_key <= year(end_date) * 100 + month(end_date)"""


def publish_view(warehouse: Warehouse, name: str, query: str) -> None:
    """Create or replace a warehouse view defined by ``query``."""
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {warehouse.sql_name(name)} AS {query}")


def publish_table_function(
    warehouse: Warehouse, name: str, parameters: str, query: str
) -> None:
    """Create or replace a SQL table function in the warehouse, defined by ``query``."""
    signature = f"{warehouse.sql_name(name)}({parameters})"
    warehouse.spark.sql(
        f"CREATE OR REPLACE FUNCTION {signature} RETURNS TABLE RETURN {query}"
    )


def publish_category_year_view(warehouse: Warehouse) -> None:
    """Publish the ``kpi_category_year`` view.

    A view cannot detect skewed product keys in advance. However, nothing downstream of the join
    requires partitioning by product, so AQE splits skewed partitions with its default settings.
    """
    fact, products, dates = map(warehouse.sql_name, (FACT, "dim_product", "dim_date"))
    source = f"{fact} JOIN {products} USING (product_key) JOIN {dates} ON date_key = order_date_key"
    publish_view(warehouse, CATEGORY_YEAR_VIEW, CATEGORY_YEAR_KPIS.format(facts=source))


def publish_date_range_function(warehouse: Warehouse) -> None:
    """Publish ``kpi_date_range(start_date, end_date)``: one row of KPIs for an inclusive range."""
    fact, dates = map(warehouse.sql_name, (FACT, "dim_date"))
    month_filter = (
        _MONTH_PARTITION_FILTER if ORDER_MONTH in warehouse.stored(FACT).columns else ""
    )
    query = DATE_RANGE_KPIS.format(fact=fact, dates=dates, months=month_filter)
    publish_table_function(
        warehouse, DATE_RANGE_FUNCTION, "start_date DATE, end_date DATE", query
    )


def call_date_range_function(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Call the published ``kpi_date_range`` function through SQL.

    Temporarily switches the current database, since Spark only resolves table functions there.
    """
    catalog = warehouse.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(quoted(warehouse.database))
    try:
        query = f"SELECT * FROM {DATE_RANGE_FUNCTION}(:start, :end)"
        return warehouse.spark.sql(query, args={"start": start_date, "end": end_date})
    finally:
        catalog.setCurrentDatabase(previous_database)
