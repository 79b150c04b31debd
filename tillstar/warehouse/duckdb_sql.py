"""DuckDB reference queries for loads and audits, used by the tests to validate the Spark jobs.

New surrogate keys may be assigned in any order, so jobs that return them have no reference query.
"""

from tillstar.reports.duckdb_sql import CATEGORY_YEAR_MEASURES, KPI_DATE_RANGE
from tillstar.schema import LINE_COLUMNS, STAGING_MAX_LENGTHS, WAREHOUSE_SCHEMAS

HAS_NULL = "(" + " OR ".join(f"{name} IS NULL" for name in LINE_COLUMNS) + ")"
IS_TOO_LONG = "coalesce({}, false)".format(
    " OR ".join(
        f"length({name}) > {limit}" for name, limit in STAGING_MAX_LENGTHS.items()
    )
)
VALID_FEED = f"(SELECT * FROM order_feed WHERE NOT {HAS_NULL} AND NOT {IS_TOO_LONG})"

# Expected customer dimension after loading the feed row by row.
CUSTOMERS_AFTER_FEED = f"""(
  SELECT customer_id, customer_name, segment FROM dim_customer
  UNION ALL
  SELECT customer_id, arg_min(customer_name, arrival_no), arg_min(segment, arrival_no)
  FROM {VALID_FEED} ANTI JOIN dim_customer USING (customer_id)
  GROUP BY customer_id
)"""

_LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
_PRODUCT_COLUMNS_SQL = "product_id, product_name, category, sub_category"
_LOCATION_COLUMNS_SQL = "city, state, postal_code, region, country"

ACCEPTED_STAGING = """(
  SELECT * FROM staging_lines
  WHERE NOT EXISTS (
    SELECT 1 FROM staging_lines ANTI JOIN dim_customer USING (customer_id)
    GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1)
)"""


def _date_key_sql(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS BIGINT)"


def stored_lines_sql(lines: str, customers: str) -> str:
    """Build a query for ``lines`` as read back after a load, with attributes from ``customers``."""
    columns = [
        (
            f"coalesce(c.{name}, l.{name}) AS {name}"
            if name in ("customer_name", "segment")
            else name
        )
        for name in LINE_COLUMNS[1:]
    ]
    return f"""SELECT row_id AS sales_key, {", ".join(columns)}
               FROM {lines} AS l LEFT JOIN {customers} AS c USING (customer_id)"""


_NEW_STAGED = (
    f"(SELECT * FROM {ACCEPTED_STAGING} ANTI JOIN fact_sales ON sales_key = row_id)"
)

WAREHOUSE_INCREMENTAL_LOAD = stored_lines_sql(_NEW_STAGED, "dim_customer")

WAREHOUSE_LOAD_WITH_QUARANTINE = f"""
WITH outcomes AS (
  SELECT arrival_no, load_no, row_id, customer_id,
         CASE WHEN {HAS_NULL} THEN 'missing_value'
              WHEN {IS_TOO_LONG} THEN 'too_long'
              WHEN row_id IN (SELECT sales_key FROM fact_sales) THEN 'already_loaded'
              WHEN arrival_no IN (SELECT min(arrival_no) FROM {VALID_FEED} GROUP BY row_id)
                THEN 'loaded'
              ELSE 'repeated'
         END AS outcome
  FROM order_feed
)
SELECT arrival_no, load_no, row_id, outcome, customer_name, segment
FROM outcomes
LEFT JOIN {CUSTOMERS_AFTER_FEED} AS c ON c.customer_id = outcomes.customer_id AND outcome = 'loaded'
"""

CREATE_WAREHOUSE = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, column_name,
               replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int')
                 AS data_type,
               (SELECT count(*) FROM {table}) AS row_count
        FROM (DESCRIBE {table})""" for table in WAREHOUSE_SCHEMAS)

RELOAD_STAGING = f"""
WITH latest AS (SELECT {_LINE_COLUMNS_SQL} FROM order_feed QUALIFY load_no = max(load_no) OVER ())
SELECT * FROM latest
WHERE (SELECT count(DISTINCT row_id) = count(*) AND NOT bool_or({HAS_NULL} OR {IS_TOO_LONG})
       FROM latest)
"""

APPEND_NEW_ROWS = f"""
SELECT {_LINE_COLUMNS_SQL}, load_no
FROM (SELECT * FROM staging_lines UNION ALL BY NAME SELECT * FROM order_feed)
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY load_no NULLS FIRST, arrival_no) = 1
"""

LOAD_DIM_DATE = f"""
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT {_date_key_sql("seen")}, seen, CAST(day(seen) AS INT), CAST(month(seen) AS INT), monthname(seen),
       CAST(quarter(seen) AS INT), CAST(year(seen) AS INT), true
FROM (SELECT unnest([order_date, ship_date]) AS seen FROM staging_lines
      EXCEPT SELECT full_date FROM dim_date)
"""

LOAD_FACT_SALES = f"""
SELECT *, false AS is_new FROM fact_sales
UNION ALL
SELECT row_id, order_id, {_date_key_sql("order_date")}, {_date_key_sql("ship_date")}, customer_key,
       product_key, location_key, ship_mode_key, sales, quantity, discount, profit, true
FROM staging_lines
ANTI JOIN fact_sales ON sales_key = row_id
JOIN dim_customer USING (customer_id)
JOIN dim_product USING ({_PRODUCT_COLUMNS_SQL})
JOIN dim_location USING ({_LOCATION_COLUMNS_SQL})
JOIN dim_ship_mode USING (ship_mode)
"""

CATEGORY_YEAR_KPIS_AFTER_LOAD = f"""
SELECT category, calendar_year, {CATEGORY_YEAR_MEASURES}
FROM (
  SELECT *, CAST(order_date_key // 10000 AS INT) AS calendar_year
  FROM fact_sales JOIN dim_product USING (product_key)
  WHERE order_date_key IN (
    SELECT date_key FROM dim_date
    UNION SELECT {_date_key_sql("unnest([order_date, ship_date])")} FROM {ACCEPTED_STAGING})
  UNION ALL BY NAME
  SELECT *, CAST(year(order_date) AS INT) AS calendar_year FROM {_NEW_STAGED}
)
GROUP BY category, calendar_year
"""

ACCEPTANCE_RANGE_KPIS = f"""
WITH kpi_periods(period_id, start_date, end_date) AS (
  VALUES (1, DATE '2023-03-15', DATE '2024-02-29'), (2, DATE '2024-11-12', DATE '2024-11-12'),
         (3, DATE '2019-01-01', DATE '2019-12-31')
)
SELECT * EXCLUDE (period_id) FROM ({KPI_DATE_RANGE})
"""

_NON_NULL_CUSTOMER_FILTER = (
    "FILTER (customer_id || customer_name || segment IS NOT NULL)"
)

CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT load_no, '{rule}' AS rule, '{name}' AS column_name, {violations} AS violations
        FROM order_feed GROUP BY load_no"""
    for rule, name, violations in [
        *(("not_null", name, f"count(*) - count({name})") for name in LINE_COLUMNS),
        *(
            ("max_length", name, f"count(*) FILTER (length({name}) > {limit})")
            for name, limit in STAGING_MAX_LENGTHS.items()
        ),
        ("primary_key", "row_id", "count(row_id) - count(DISTINCT row_id)"),
        (
            "unique",
            "customer_id",
            f"""count(DISTINCT (customer_id, customer_name, segment)) {_NON_NULL_CUSTOMER_FILTER}
                - count(DISTINCT customer_id) {_NON_NULL_CUSTOMER_FILTER}""",
        ),
    ]
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{foreign_key}' AS foreign_key, (SELECT count(*) FROM fact_sales) AS fact_rows,
               count(*) AS orphan_rows, count(DISTINCT {foreign_key}) AS orphan_keys
        FROM fact_sales WHERE {foreign_key} NOT IN (SELECT {primary_key} FROM {table})"""
    for foreign_key, table, primary_key in [
        ("order_date_key", "dim_date", "date_key"),
        ("ship_date_key", "dim_date", "date_key"),
        ("customer_key", "dim_customer", "customer_key"),
        ("product_key", "dim_product", "product_key"),
        ("location_key", "dim_location", "location_key"),
        ("ship_mode_key", "dim_ship_mode", "ship_mode_key"),
    ]
)

RECONCILE_STAGING_WITH_FACT = f"""
SELECT row_id,
       CASE WHEN sales_key IS NULL THEN 'new'
            WHEN (s.order_id, {_date_key_sql("order_date")}, {_date_key_sql("ship_date")},
                  s.sales, s.quantity, s.discount, s.profit)
               = (f.order_id, order_date_key, ship_date_key,
                  f.sales, f.quantity, f.discount, f.profit) THEN 'same'
            ELSE 'changed'
       END AS status,
       s.sales - f.sales AS sales_change,
       CAST(s.quantity AS BIGINT) - f.quantity AS quantity_change,
       s.profit - f.profit AS profit_change
FROM staging_lines AS s LEFT JOIN fact_sales AS f ON sales_key = row_id
"""

CUSTOMER_ATTRIBUTE_CONFLICTS = """
SELECT customer_id, customer_name, segment, customer_key IS NOT NULL AS is_stored,
       coalesce(sightings, 0) AS feed_rows, first_load_no
FROM dim_customer
FULL JOIN (
  SELECT customer_id, customer_name, segment, count(*) AS sightings, min(load_no) AS first_load_no
  FROM order_feed WHERE customer_id || customer_name || segment IS NOT NULL GROUP BY ALL
) USING (customer_id, customer_name, segment)
QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
"""

LOCATION_SPELLING_VARIANTS = f"""
SELECT {_LOCATION_COLUMNS_SQL}, location_key, coalesce(sightings, 0) AS staged_lines,
       count(*) OVER (PARTITION BY [rtrim(lower(part), ' ') FOR part IN [{_LOCATION_COLUMNS_SQL}]])
         AS group_size
FROM dim_location
FULL JOIN (SELECT {_LOCATION_COLUMNS_SQL}, count(*) AS sightings FROM staging_lines GROUP BY ALL)
  USING ({_LOCATION_COLUMNS_SQL})
QUALIFY group_size > 1
"""

# New customers are identified by customer_id because their surrogate keys are not known in advance.
PERIOD_KPIS_AROUND_LOAD = f"""
WITH facts_after AS (
  SELECT order_id, order_date_key, CAST(customer_key AS VARCHAR) AS customer_key, sales, profit
  FROM fact_sales
  UNION ALL
  SELECT order_id, {_date_key_sql("order_date")},
         coalesce(CAST(customer_key AS VARCHAR), 'new ' || customer_id), sales, profit
  FROM {_NEW_STAGED} LEFT JOIN dim_customer USING (customer_id)
), dates_after AS (
  SELECT {_date_key_sql("full_date")} AS date_key, full_date
  FROM (SELECT full_date FROM dim_date
        UNION SELECT unnest([order_date, ship_date]) FROM {ACCEPTED_STAGING})
)
SELECT 'before_load' AS phase, * FROM ({KPI_DATE_RANGE})
UNION ALL
SELECT 'after_load', *
FROM ({KPI_DATE_RANGE.replace("fact_sales", "facts_after").replace("dim_date", "dates_after")})
"""


def _member_usage_sql(table: str, *foreign_keys: str) -> str:
    primary_key = WAREHOUSE_SCHEMAS[table].names[0]
    date_expr = (
        "strptime(printf('%08d', member_key), '%Y%m%d')"
        if table == "dim_date"
        else "NULL"
    )
    return f"""
    SELECT '{table}' AS table_name, member_key,
           member_key NOT IN (SELECT {primary_key} FROM {table}) AS is_new,
           CAST({date_expr} AS DATE) AS full_date,
           count(sales_key) AS num_facts, coalesce(sum(sales), 0) AS total_sales
    FROM (SELECT {primary_key} AS member_key FROM {table}
          UNION SELECT unnest([{", ".join(foreign_keys)}]) FROM fact_sales)
    LEFT JOIN fact_sales ON {foreign_keys[0]} = member_key
    GROUP BY member_key"""


MEMBER_USAGE_AFTER_REPAIR = " UNION ALL ".join(
    [
        _member_usage_sql("dim_customer", "customer_key"),
        _member_usage_sql("dim_product", "product_key"),
        _member_usage_sql("dim_location", "location_key"),
        _member_usage_sql("dim_ship_mode", "ship_mode_key"),
        _member_usage_sql("dim_date", "order_date_key", "ship_date_key"),
    ]
)
