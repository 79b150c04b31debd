"""DuckDB reference queries that the tests use to validate the Spark reports."""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for an exactly rounded decimal ratio, avoiding DuckDB's floating-point division."""
    dividend = f"CAST(CAST({numerator} AS DECIMAL(30, 4)) * 10000 AS HUGEINT)"
    divisor = (
        f"nullif(CAST(CAST({denominator} AS DECIMAL(30, 4)) * 10000 AS HUGEINT), 0)"
    )
    unscaled = (
        f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * ({unscaled}) AS DECIMAL(30, 0)) * {10**-scale}"


_MARGIN = rounded_ratio("100 * sum(profit)", "sum(sales)", 2) + " AS profit_margin_pct"
_ORDER_VALUE = (
    rounded_ratio("sum(sales)", "count(DISTINCT order_id)", 2) + " AS avg_order_value"
)
_DISCOUNT = rounded_ratio("sum(discount)", "count(*)", 3) + " AS avg_discount"
_GROWTH = rounded_ratio("100 * (total_sales - prev_month_sales)", "prev_month_sales", 2)
_TOTALS = "sum(sales) AS total_sales, sum(profit) AS total_profit"
_DATED_FACTS = "fact_sales JOIN dim_date ON date_key = order_date_key"

CATEGORY_YEAR_MEASURES = f"""
count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
{_TOTALS}, {_MARGIN}, {_DISCOUNT}
"""

KPI_CATEGORY_YEAR = f"""
SELECT category, calendar_year, {CATEGORY_YEAR_MEASURES}
FROM {_DATED_FACTS} JOIN dim_product USING (product_key)
GROUP BY category, calendar_year
"""

KPI_DATE_RANGE = f"""
SELECT period_id, start_date AS period_start, end_date AS period_end,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_key) AS total_customers,
       {_TOTALS}, {_MARGIN}, {_ORDER_VALUE}
FROM kpi_periods LEFT JOIN ({_DATED_FACTS}) ON full_date BETWEEN start_date AND end_date
GROUP BY period_id, start_date, end_date
"""

DISTINCT_COUNTS_BY_DATE_RANGE = f"""
SELECT period_id, count(sales_key) AS num_order_lines, sum(sales) AS total_sales,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers
FROM kpi_periods LEFT JOIN ({_DATED_FACTS}) ON full_date BETWEEN start_date AND end_date
GROUP BY period_id
"""

KPI_ROLLUP = f"""
SELECT region, category, segment, calendar_year,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_key) AS total_customers,
       {_TOTALS}, {_MARGIN}, {_ORDER_VALUE}
FROM {_DATED_FACTS}
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_location USING (location_key)
GROUP BY CUBE (region, category, segment, calendar_year)
HAVING count(*) > 0
"""

STAR_DETAIL = f"""
SELECT sales_key, order_id, full_date AS order_date, customer_name, segment, product_name, category,
       sub_category, city, state, ship_mode, sales, quantity, discount, profit
FROM {_DATED_FACTS}
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_location USING (location_key)
JOIN dim_ship_mode USING (ship_mode_key)
"""

ABOVE_AVERAGE_LINES = """
SELECT sales_key, order_id, sales
FROM fact_sales
WHERE sales * (SELECT count(*) FROM fact_sales) > (SELECT sum(sales) FROM fact_sales)
"""

REGION_CATEGORY_PROFIT = f"""
SELECT region, category, {_TOTALS}
FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_location USING (location_key)
GROUP BY region, category
ORDER BY total_profit DESC
"""

REGION_CATEGORY_SALES = (
    f"SELECT region, category, total_sales FROM ({REGION_CATEGORY_PROFIT})"
)

PROFIT_TIER_COUNTS = """
SELECT category,
       CASE WHEN profit > 20 THEN 'Healthy Margin' WHEN profit >= 0 THEN 'Low Margin' ELSE 'Loss'
       END AS profit_tier,
       count(*) AS num_order_lines
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY category, profit_tier
"""

SUBCATEGORY_MARGIN_TIERS = f"""
SELECT category, sub_category, {_TOTALS}, {_MARGIN},
       CASE WHEN total_profit < 0 THEN 'Loss-Making'
            WHEN total_sales = 0 THEN NULL
            WHEN total_sales < 0 OR total_profit * 10 < total_sales THEN 'Thin Margin'
            ELSE 'Profitable'
       END AS margin_tier
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY category, sub_category
ORDER BY profit_margin_pct
"""

DISCOUNT_BY_OUTCOME = f"""
SELECT if(profit < 0, 'Loss-Making', 'Profitable') AS order_outcome,
       count(*) AS num_order_lines, {_DISCOUNT}
FROM fact_sales
GROUP BY order_outcome
"""

_BUYERS = """
WITH buyers AS (
  SELECT customer_key, customer_id, customer_name, segment, sum(sales) AS total_spend,
         sum(profit) AS customer_profit, count(DISTINCT order_id) AS orders
  FROM fact_sales JOIN dim_customer USING (customer_key)
  GROUP BY ALL
)
"""

CUSTOMERS_ABOVE_SEGMENT = f"""{_BUYERS}
SELECT customer_name, segment, customer_profit
FROM buyers
WINDOW peers AS (PARTITION BY segment)
QUALIFY customer_profit * count(*) OVER peers > sum(customer_profit) OVER peers
"""

CUSTOMER_ORDER_COUNTS = """
SELECT customer_name, segment, count(DISTINCT order_id) AS order_count
FROM dim_customer LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_name, segment
ORDER BY order_count DESC
"""

TOP_CUSTOMERS = f"""{_BUYERS}
SELECT customer_name, segment, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC) AS INT) AS spend_rank
FROM buyers
ORDER BY spend_rank, customer_id
LIMIT 10
"""

REPEAT_CUSTOMERS = f"""{_BUYERS}
SELECT if(orders = 1, 'One-Time Customer', 'Repeat Customer') AS customer_type,
       count(*) AS num_customers
FROM buyers
GROUP BY customer_type
"""

SEGMENT_ORDER_VALUE = f"""
SELECT segment, count(DISTINCT customer_key) AS num_customers,
       count(DISTINCT order_id) AS num_orders, sum(sales) AS total_sales, {_ORDER_VALUE}
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY segment
ORDER BY total_sales DESC
"""

CUSTOMER_SPEND_CONCENTRATION = f"""{_BUYERS}
SELECT * EXCLUDE (overall),
       {rounded_ratio("100 * cumulative_spend", "overall", 2)} AS cumulative_pct
FROM (
  SELECT customer_id, segment, total_spend, rank() OVER by_spend AS spend_rank,
         sum(total_spend) OVER by_spend AS cumulative_spend, sum(total_spend) OVER () AS overall
  FROM buyers
  WINDOW by_spend AS (ORDER BY total_spend DESC)
)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH lines AS (
  SELECT customer_key, full_date,
         CAST(date_trunc('month', min(full_date) OVER (PARTITION BY customer_key)) AS DATE)
           AS cohort_month
  FROM {_DATED_FACTS} JOIN dim_customer USING (customer_key)
), cohorts AS (
  SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, full_date) AS INT) AS months_since,
       cohort_size, count(DISTINCT customer_key) AS active_customers,
       {rounded_ratio("100 * count(DISTINCT customer_key)", "cohort_size", 2)} AS retention_pct
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

TOP_PRODUCTS = """
SELECT product_name, sum(sales) AS total_revenue
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY product_name
ORDER BY total_revenue DESC, product_name
LIMIT 5
"""

TOP_PRODUCTS_BY_STATE_YEAR = f"""
SELECT state, calendar_year, product_name, sum(sales) AS total_revenue,
       CAST(rank() OVER (PARTITION BY state, calendar_year ORDER BY sum(sales) DESC) AS INT)
         AS revenue_rank
FROM {_DATED_FACTS} JOIN dim_product USING (product_key) JOIN dim_location USING (location_key)
GROUP BY state, calendar_year, product_name
QUALIFY revenue_rank <= 5
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
  SELECT a.product_key AS source, b.product_key AS target
  FROM dim_product AS a JOIN dim_product AS b USING (product_id)
  UNION
  SELECT a.product_key, b.product_key
  FROM dim_product AS a JOIN dim_product AS b USING (product_name)
), reachable AS (
  SELECT source, target FROM links
  UNION
  SELECT reachable.source, links.target FROM reachable JOIN links ON links.source = reachable.target
), members AS (
  SELECT source AS product_key, min(target) AS group_key FROM reachable GROUP BY source
), revenues AS (
  SELECT group_key, count(DISTINCT product_key) AS group_size,
         coalesce(sum(sales), 0) AS group_revenue
  FROM members LEFT JOIN fact_sales USING (product_key)
  GROUP BY group_key
)
SELECT product_key, product_id, product_name, group_key, group_size, group_revenue
FROM dim_product JOIN members USING (product_key) JOIN revenues USING (group_key)
"""

YEARLY_TREND = f"""
SELECT calendar_year, {_TOTALS} FROM {_DATED_FACTS} GROUP BY calendar_year ORDER BY calendar_year
"""

TOP_MONTHS = f"""
SELECT calendar_year, month_name, sum(sales) AS total_sales,
       CAST(rank() OVER (ORDER BY sum(sales) DESC) AS INT) AS sales_rank
FROM {_DATED_FACTS}
GROUP BY calendar_year, month_name
QUALIFY sales_rank <= 5
ORDER BY sales_rank
"""

MONTHLY_GROWTH = f"""
SELECT * EXCLUDE (first_day), {_GROWTH} AS mom_growth_pct
FROM (
  SELECT calendar_year, month_name, min(full_date) AS first_day, sum(sales) AS total_sales,
         lag(sum(sales)) OVER (ORDER BY min(full_date)) AS prev_month_sales
  FROM {_DATED_FACTS}
  GROUP BY calendar_year, month_name
)
ORDER BY first_day
"""

PRODUCT_MONTHLY_GROWTH = f"""
WITH months AS (
  SELECT product_id, CAST(date_trunc('month', full_date) AS DATE) AS year_month,
         sum(sales) AS total_sales
  FROM {_DATED_FACTS} JOIN dim_product USING (product_key)
  GROUP BY ALL
)
SELECT *, {_GROWTH} AS mom_growth_pct
FROM (
  SELECT *, lag(year_month) OVER history AS prev_month,
         lag(total_sales) OVER history AS prev_month_sales
  FROM months
  WINDOW history AS (PARTITION BY product_id ORDER BY year_month)
)
"""

DAILY_SHIPPING_BACKLOG = """
WITH lines AS (
  SELECT ship_mode, o.full_date AS ordered, s.full_date AS shipped, sales
  FROM fact_sales
  JOIN dim_ship_mode USING (ship_mode_key)
  JOIN dim_date AS o ON o.date_key = order_date_key
  JOIN dim_date AS s ON s.date_key = ship_date_key
  WHERE s.full_date >= o.full_date
), days AS (
  SELECT ship_mode, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE)
           AS calendar_day
  FROM (SELECT ship_mode, min(ordered) AS first_day, max(shipped) AS last_day FROM lines GROUP BY 1)
)
SELECT days.ship_mode, calendar_day,
       count(*) FILTER (ordered = calendar_day) AS lines_ordered,
       count(*) FILTER (shipped = calendar_day) AS lines_shipped,
       count(*) FILTER (shipped > calendar_day) AS lines_open,
       coalesce(sum(sales) FILTER (shipped > calendar_day), 0) AS sales_open
FROM days
LEFT JOIN lines ON lines.ship_mode = days.ship_mode AND calendar_day BETWEEN ordered AND shipped
GROUP BY ALL
"""

DISCOUNT_CAP_IMPACT = """
SELECT category, sub_category, count(*) AS num_order_lines,
       count(*) FILTER (is_capped) AS num_capped_lines,
       count(*) FILTER (discount >= 1) AS num_unpriced_lines,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(sales + gain) AS sales_at_limit, sum(profit + gain) AS profit_at_limit,
       sum(gain) AS profit_gain
FROM (
  SELECT *, discount > 0.2 AND discount < 1 AS is_capped,
         if(is_capped, sales::DOUBLE * 0.8 / (1 - discount) - sales, 0) AS gain
  FROM fact_sales JOIN dim_product USING (product_key)
)
GROUP BY category, sub_category
"""

PROFIT_CHANGE_BRIDGE = """
WITH products AS (
  SELECT category, product_key, calendar_year, sum(profit) AS p,
         sum(sales::DOUBLE / if(discount < 1, 1 - discount, 1)) AS l,
         l - sum(sales) AS d, sum(sales) - p AS c
  FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date ON date_key = order_date_key
  GROUP BY category, product_key, calendar_year
), rates AS (
  SELECT b.category, b.calendar_year,
         sum(a.d * b.l / a.l - b.d) AS discounts, sum(a.c * b.l / a.l - b.c) AS costs
  FROM products AS a
  JOIN products AS b ON b.product_key = a.product_key AND b.calendar_year = a.calendar_year + 1
  WHERE a.l > 1e-6 AND b.l > 1e-6
  GROUP BY b.category, b.calendar_year
), years AS (
  SELECT category, calendar_year, sum(p) AS p, sum(l) AS l
  FROM products GROUP BY category, calendar_year
)
SELECT b.category, b.calendar_year, a.p AS prev_profit, b.p AS total_profit,
       b.p - a.p AS profit_change, if(a.l > 1e-6, a.p * (b.l / a.l - 1), 0) AS volume_effect,
       coalesce(discounts, 0) AS discount_effect, coalesce(costs, 0) AS cost_effect,
       profit_change - volume_effect - discount_effect - cost_effect AS mix_effect
FROM years AS a
JOIN years AS b ON b.category = a.category AND b.calendar_year = a.calendar_year + 1
LEFT JOIN rates ON rates.category = b.category AND rates.calendar_year = b.calendar_year
"""
