"""Reference DuckDB SQL for the end-to-end jobs, used by the tests to verify the Spark results."""

from tillstar.cleaning import duckdb_sql as cleaning
from tillstar.exploration import duckdb_sql as exploration
from tillstar.reports import duckdb_sql as reports

CLEAN_ORDER_SHEET = f"SELECT * FROM {cleaning.CLEANED_SHEET}"

WAREHOUSE_REPORT_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count,
               CAST(sum({sales_col}) AS DECIMAL(20, 4)) AS sales_total
        FROM ({statement})"""
    for name, statement, sales_col in [
        ("kpi_category_year", reports.KPI_CATEGORY_YEAR, "total_sales"),
        ("star_detail", reports.STAR_DETAIL, "sales"),
        ("region_category_profit", reports.REGION_CATEGORY_PROFIT, "total_sales"),
        ("profit_tier_counts", reports.PROFIT_TIER_COUNTS, "NULL"),
        ("above_average_lines", reports.ABOVE_AVERAGE_LINES, "sales"),
        ("customers_above_segment", reports.CUSTOMERS_ABOVE_SEGMENT, "NULL"),
        ("top_products", reports.TOP_PRODUCTS, "total_revenue"),
        ("customer_order_counts", reports.CUSTOMER_ORDER_COUNTS, "NULL"),
        ("top_months", reports.TOP_MONTHS, "total_sales"),
        ("top_customers", reports.TOP_CUSTOMERS, "total_spend"),
        ("subcategory_margin_tiers", reports.SUBCATEGORY_MARGIN_TIERS, "total_sales"),
        ("discount_by_outcome", reports.DISCOUNT_BY_OUTCOME, "NULL"),
        ("repeat_customers", reports.REPEAT_CUSTOMERS, "NULL"),
        ("segment_order_value", reports.SEGMENT_ORDER_VALUE, "total_sales"),
        ("yearly_trend", reports.YEARLY_TREND, "total_sales"),
        ("monthly_growth", reports.MONTHLY_GROWTH, "total_sales"),
    ]
)

EXPLORATION_REPORT_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count,
               CAST(sum({control_col}) AS DOUBLE) AS control_total
        FROM ({statement})"""
    for name, statement, control_col in [
        ("profile_columns", cleaning.PROFILE_COLUMNS, "missing_count"),
        ("summary_statistics", exploration.SUMMARY_STATISTICS, "NULL"),
        ("kpi_summary", exploration.KPI_SUMMARY, "NULL"),
        ("correlation_matrix", exploration.CORRELATION_MATRIX, "NULL"),
        ("monthly_sales", exploration.MONTHLY_SALES, "sales"),
        ("category_sales_profit_long", exploration.CATEGORY_SALES_PROFIT_LONG, "NULL"),
        ("segment_profit_box", exploration.SEGMENT_PROFIT_BOX, "NULL"),
        ("ship_mode_duration", exploration.SHIP_MODE_DURATION, "NULL"),
        ("sales_tier_counts", exploration.SALES_TIER_COUNTS, "num_order_lines"),
        ("discount_profit_curve", exploration.DISCOUNT_PROFIT_CURVE, "NULL"),
        ("top_states", exploration.TOP_STATES, "sales"),
        ("subcategory_profit", exploration.SUBCATEGORY_PROFIT, "profit"),
        ("region_margin", exploration.REGION_MARGIN, "NULL"),
    ]
)
