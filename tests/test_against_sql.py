"""Check every query expressible in plain SQL against DuckDB, on typical and edge-case data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import assert_matches_sql, physical_plan, plans_for_large_tables
from tillstar.cleaning import duckdb_sql as cleaning_sql
from tillstar.cleaning import queries as cleaning
from tillstar.exploration import duckdb_sql as exploration_sql
from tillstar.exploration import queries as exploration
from tillstar.models import duckdb_sql as models_sql
from tillstar.models import queries as models
from tillstar.plans import duckdb_sql as plans_sql
from tillstar.plans import queries as plans
from tillstar.reports import duckdb_sql as reports_sql
from tillstar.reports import queries as reports
from tillstar.sources import duckdb_sql as sources_sql
from tillstar.sources import queries as sources
from tillstar.warehouse import duckdb_sql as warehouse_sql
from tillstar.warehouse import queries as warehouse

STATEMENTS = {
    sources.csv_reject_report: sources_sql.CSV_REJECT_REPORT,
    warehouse.create_warehouse: warehouse_sql.CREATE_WAREHOUSE,
    warehouse.reload_staging: warehouse_sql.RELOAD_STAGING,
    warehouse.append_new_rows: warehouse_sql.APPEND_NEW_ROWS,
    warehouse.load_dim_date: warehouse_sql.LOAD_DIM_DATE,
    warehouse.load_fact_sales: warehouse_sql.LOAD_FACT_SALES,
    warehouse.warehouse_incremental_load: warehouse_sql.WAREHOUSE_INCREMENTAL_LOAD,
    warehouse.warehouse_load_with_quarantine: warehouse_sql.WAREHOUSE_LOAD_WITH_QUARANTINE,
    warehouse.publish_kpi_view: warehouse_sql.CATEGORY_YEAR_KPIS_AFTER_LOAD,
    warehouse.publish_kpi_function: warehouse_sql.ACCEPTANCE_RANGE_KPIS,
    warehouse.layout_fact: reports_sql.REGION_CATEGORY_SALES,
    warehouse.warehouse_live_layout: warehouse_sql.PERIOD_KPIS_AROUND_LOAD,
    warehouse.warehouse_repair_orphans: warehouse_sql.MEMBER_USAGE_AFTER_REPAIR,
    warehouse.check_constraints: warehouse_sql.CHECK_CONSTRAINTS,
    warehouse.check_foreign_keys: warehouse_sql.CHECK_FOREIGN_KEYS,
    warehouse.reconcile_staging_with_fact: warehouse_sql.RECONCILE_STAGING_WITH_FACT,
    warehouse.customer_attribute_conflicts: warehouse_sql.CUSTOMER_ATTRIBUTE_CONFLICTS,
    warehouse.location_spelling_variants: warehouse_sql.LOCATION_SPELLING_VARIANTS,
    reports.kpi_category_year: reports_sql.KPI_CATEGORY_YEAR,
    reports.kpi_date_range: reports_sql.KPI_DATE_RANGE,
    reports.kpi_rollup: reports_sql.KPI_ROLLUP,
    reports.star_detail: reports_sql.STAR_DETAIL,
    reports.above_average_lines: reports_sql.ABOVE_AVERAGE_LINES,
    reports.region_category_profit: reports_sql.REGION_CATEGORY_PROFIT,
    reports.region_category_sales: reports_sql.REGION_CATEGORY_SALES,
    reports.profit_tier_counts: reports_sql.PROFIT_TIER_COUNTS,
    reports.subcategory_margin_tiers: reports_sql.SUBCATEGORY_MARGIN_TIERS,
    reports.discount_by_outcome: reports_sql.DISCOUNT_BY_OUTCOME,
    reports.discount_cap_impact: reports_sql.DISCOUNT_CAP_IMPACT,
    reports.profit_change_bridge: reports_sql.PROFIT_CHANGE_BRIDGE,
    reports.customers_above_segment: reports_sql.CUSTOMERS_ABOVE_SEGMENT,
    reports.customer_order_counts: reports_sql.CUSTOMER_ORDER_COUNTS,
    reports.top_customers: reports_sql.TOP_CUSTOMERS,
    reports.repeat_customers: reports_sql.REPEAT_CUSTOMERS,
    reports.segment_order_value: reports_sql.SEGMENT_ORDER_VALUE,
    reports.customer_spend_concentration: reports_sql.CUSTOMER_SPEND_CONCENTRATION,
    reports.customer_cohort_retention: reports_sql.CUSTOMER_COHORT_RETENTION,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.top_products_by_state_year: reports_sql.TOP_PRODUCTS_BY_STATE_YEAR,
    reports.product_identity_groups: reports_sql.PRODUCT_IDENTITY_GROUPS,
    reports.yearly_trend: reports_sql.YEARLY_TREND,
    reports.top_months: reports_sql.TOP_MONTHS,
    reports.monthly_growth: reports_sql.MONTHLY_GROWTH,
    reports.product_monthly_growth: reports_sql.PRODUCT_MONTHLY_GROWTH,
    reports.daily_shipping_backlog: reports_sql.DAILY_SHIPPING_BACKLOG,
    cleaning.profile_columns: cleaning_sql.PROFILE_COLUMNS,
    cleaning.preview_rows: cleaning_sql.PREVIEW_ROWS,
    cleaning.fill_missing_values: cleaning_sql.FILL_MISSING_VALUES,
    cleaning.outliers_cap: cleaning_sql.OUTLIERS_CAP,
    cleaning.outliers_remove: cleaning_sql.OUTLIERS_REMOVE,
    cleaning.capping_effect: cleaning_sql.CAPPING_EFFECT,
    cleaning.sales_tiers: cleaning_sql.SALES_TIERS,
    cleaning.engineer_features: cleaning_sql.ENGINEER_FEATURES,
    cleaning.narrow_types: cleaning_sql.NARROW_TYPES,
    exploration.summary_statistics: exploration_sql.SUMMARY_STATISTICS,
    exploration.kpi_summary: exploration_sql.KPI_SUMMARY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.monthly_sales: exploration_sql.MONTHLY_SALES,
    exploration.category_sales_profit_long: exploration_sql.CATEGORY_SALES_PROFIT_LONG,
    exploration.segment_profit_box: exploration_sql.SEGMENT_PROFIT_BOX,
    exploration.ship_mode_duration: exploration_sql.SHIP_MODE_DURATION,
    exploration.sales_tier_counts: exploration_sql.SALES_TIER_COUNTS,
    exploration.discount_profit_curve: exploration_sql.DISCOUNT_PROFIT_CURVE,
    exploration.top_states: exploration_sql.TOP_STATES,
    exploration.subcategory_profit: exploration_sql.SUBCATEGORY_PROFIT,
    exploration.region_margin: exploration_sql.REGION_MARGIN,
    models.discount_break_even: models_sql.DISCOUNT_BREAK_EVEN,
    plans.clean_order_sheet: plans_sql.CLEAN_ORDER_SHEET,
    plans.exploration_report_run: plans_sql.EXPLORATION_REPORT_RUN,
    plans.warehouse_report_run: plans_sql.WAREHOUSE_REPORT_RUN,
}


@pytest.fixture(scope="module", params=["everyday", "odd"])
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle.

    The edge-case data also exercises the query plans used for large tables.
    """
    is_edge_case = request.param == "odd"
    input_dir = odd_dir if is_edge_case else data_dir
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected = [case["query"] for case in cases if case["comparisons"] == request.param]

    def check_query(query):
        result = query(spark, input_dir)
        assert_matches_sql(result, input_dir, STATEMENTS[query])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
        )

    with (
        plans_for_large_tables(spark) if is_edge_case else nullcontext()
    ), ThreadPoolExecutor(3) as pool:
        yield {query: pool.submit(check_query, query) for query in selected}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_duckdb(comparisons, query):
    comparisons[query].result()
