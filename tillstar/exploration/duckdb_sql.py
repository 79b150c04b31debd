"""DuckDB reference queries for the analyses. Tests compare the Spark results against these."""

from tillstar.cleaning.duckdb_sql import CLEANED_SHEET

_CLEANED = f"WITH cleaned AS MATERIALIZED {CLEANED_SHEET}"
_MEASURES = (
    "sales",
    "profit",
    "quantity",
    "discount",
    "shipping_duration",
    "profit_margin",
)

SUMMARY_STATISTICS = _CLEANED + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
               stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT CAST({name} AS DOUBLE) AS x FROM cleaned)""" for name in _MEASURES
)

CORRELATION_MATRIX = _CLEANED + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, nullif(corr({a}, {b}), 'NaN') AS correlation
        FROM cleaned"""
    for a in _MEASURES
    for b in _MEASURES
)

KPI_SUMMARY = _CLEANED + """
SELECT metric, value
FROM (
  SELECT format('${:,.2f}', round(coalesce(sum(sales::DECIMAL(28, 12)), 0), 2)::DOUBLE)
           AS "Total Revenue",
         format('${:,.2f}', round(coalesce(sum(profit::DECIMAL(28, 12)), 0), 2)::DOUBLE)
           AS "Total Profit",
         format('{:.2f}%', 100 * coalesce(sum(profit), 0) / nullif(sum(sales), 0))
           AS "Overall Profit Margin",
         format('{:,}', count(DISTINCT order_id)) AS "Total Orders",
         format('{:,}', CAST(coalesce(sum(quantity), 0) AS BIGINT)) AS "Units Sold",
         format('{:.1f} Days', avg(shipping_duration)) AS "Avg Shipping Time"
  FROM cleaned
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""

MONTHLY_SALES = f"""{_CLEANED}
SELECT year_month, coalesce(sum(sales), 0) AS sales
FROM cleaned WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month
"""

CATEGORY_SALES_PROFIT_LONG = _CLEANED + " UNION ALL ".join(
    f"""SELECT category, '{name}' AS variable, coalesce(sum({name}), 0) AS value
        FROM cleaned WHERE category IS NOT NULL GROUP BY category"""
    for name in ("Sales", "Profit")
)

SEGMENT_PROFIT_BOX = f"""{_CLEANED}, boxes AS (
  SELECT segment, quantile_cont(profit, 0.25) AS q1, quantile_cont(profit, 0.5) AS median,
         quantile_cont(profit, 0.75) AS q3
  FROM cleaned GROUP BY segment
), placed AS (
  SELECT boxes.*, profit,
         profit BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
  FROM cleaned JOIN boxes USING (segment) WHERE profit IS NOT NULL
)
SELECT segment, q1, median, q3, least(min(profit) FILTER (inside), q1) AS whisker_low,
       greatest(max(profit) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS num_outliers
FROM placed GROUP BY segment, q1, median, q3
"""

SHIP_MODE_DURATION = f"""{_CLEANED}
SELECT ship_mode, avg(shipping_duration) AS avg_shipping_duration
FROM cleaned WHERE ship_mode IS NOT NULL GROUP BY ship_mode
"""

SALES_TIER_COUNTS = f"""{_CLEANED}
SELECT sales_category, count(sales) AS num_order_lines
FROM (VALUES ('Low'), ('Medium'), ('High')) AS tiers(sales_category)
LEFT JOIN cleaned USING (sales_category)
GROUP BY sales_category
"""

DISCOUNT_PROFIT_CURVE = f"""{_CLEANED}
SELECT discount, avg(profit) AS avg_profit
FROM cleaned WHERE discount IS NOT NULL AND profit IS NOT NULL GROUP BY discount ORDER BY discount
"""

TOP_STATES = f"""{_CLEANED}
SELECT state, coalesce(sum(sales), 0) AS sales
FROM cleaned WHERE state IS NOT NULL GROUP BY state ORDER BY 2 DESC, state LIMIT 10
"""

SUBCATEGORY_PROFIT = f"""{_CLEANED}
SELECT sub_category, coalesce(sum(profit), 0) AS profit
FROM cleaned WHERE sub_category IS NOT NULL GROUP BY sub_category ORDER BY 2
"""

REGION_MARGIN = f"""{_CLEANED}
SELECT region, avg(profit_margin) AS avg_profit_margin
FROM cleaned WHERE region IS NOT NULL GROUP BY region
"""
