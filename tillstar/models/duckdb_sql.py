"""DuckDB reference SQL for tests: the break-even regression and the other models' targets."""

DISCOUNT_BREAK_EVEN = """
SELECT *, if(slope < -1e-9, -intercept / slope, NULL) AS break_even_discount
FROM (
  SELECT category, sub_category, count(*) AS num_order_lines,
         if(count(DISTINCT discount) > 1, regr_intercept(margin, discount), NULL) AS intercept,
         if(count(DISTINCT discount) > 1, regr_slope(margin, discount), NULL) AS slope
  FROM (SELECT *, CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) AS margin FROM fact_sales)
  JOIN dim_product USING (product_key)
  WHERE sales > 0
  GROUP BY category, sub_category
)
"""

LINE_OUTCOMES = """
SELECT sales_key, profit < 0 AS is_loss, CAST(discount AS DOUBLE) AS discount,
       calendar_year = max(calendar_year) OVER () AS is_latest
FROM fact_sales JOIN dim_date ON date_key = order_date_key JOIN dim_product USING (product_key)
"""

CUSTOMER_RETURNS = """
SELECT customer_key, first_day AS first_order_date,
       if(last_day - first_day >= 365, bool_or(full_date - first_day BETWEEN 1 AND 365), NULL)
         AS came_back,
       segment
FROM (
  SELECT *, min(full_date) OVER (PARTITION BY customer_key) AS first_day,
         max(full_date) OVER () AS last_day
  FROM fact_sales JOIN dim_date ON date_key = order_date_key JOIN dim_customer USING (customer_key)
)
GROUP BY customer_key, segment, first_day, last_day
"""

MONTHLY_SALES = """
SELECT sub_category, CAST(date_trunc('month', full_date) AS DATE) AS year_month, sum(sales) AS sales
FROM fact_sales JOIN dim_date ON date_key = order_date_key JOIN dim_product USING (product_key)
GROUP BY ALL
"""
