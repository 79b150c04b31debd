"""DuckDB SQL reference implementations of the cleaning steps, used to test the Spark jobs."""

from tillstar.schema import TABLE_SCHEMAS

_SHEET_TYPES = {
    field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS["order_sheet"]
}

SHEET = "(SELECT * REPLACE ({}) FROM order_sheet)".format(
    ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name, dtype in _SHEET_TYPES.items()
        if dtype == "double"
    )
)


def _quantile(column: str, p: float, table: str) -> str:
    return f"""(
      SELECT below + (above - below) * CAST(place % 1 AS DOUBLE)
      FROM (
        SELECT {p} * (count(*) - 1) AS place, list_sort(list({column})) AS sorted,
               sorted[CAST(floor(place) AS INT) + 1] AS below,
               sorted[CAST(ceil(place) AS INT) + 1] AS above
        FROM {table} WHERE {column} IS NOT NULL))"""


def _fence(column: str, side: str, table: str) -> str:
    fence = {"lower": "q1 - 1.5 * (q3 - q1)", "upper": "q3 + 1.5 * (q3 - q1)"}[side]
    q1 = _quantile(column, 0.25, table)
    q3 = _quantile(column, 0.75, table)
    return f"(SELECT {fence} FROM (SELECT {q1} AS q1, {q3} AS q3))"


def _clipped(column: str, table: str) -> str:
    lower = _fence(column, "lower", table)
    upper = _fence(column, "upper", table)
    return f"if({column} IS NULL, NULL, least(greatest({column}, {lower}), {upper}))"


def _within_fences(column: str, table: str) -> str:
    lower = _fence(column, "lower", table)
    upper = _fence(column, "upper", table)
    return f"{column} BETWEEN {lower} - 1e-9 AND {upper} + 1e-9"


def capped(table: str) -> str:
    """Build a subquery that clips sales and profit in ``table`` to their IQR fences."""
    return f"""(
      WITH uncapped AS MATERIALIZED (SELECT * FROM {table})
      SELECT * REPLACE ({_clipped("sales", "uncapped")} AS sales,
                        {_clipped("profit", "uncapped")} AS profit)
      FROM uncapped)"""


def features_subquery(table: str) -> str:
    """Build a subquery that adds the six feature columns to ``table``."""
    return f"""(
      WITH plain AS MATERIALIZED (SELECT * FROM {table})
      SELECT *,
             CAST(floor((epoch(ship_date) - epoch(order_date)) / 86400) AS INT)
               AS shipping_duration,
             coalesce(profit / nullif(sales, 0), 0) AS profit_margin,
             CAST(month(order_date) AS INT) AS order_month,
             CAST(year(order_date) AS INT) AS order_year,
             CAST(date_trunc('month', order_date) AS DATE) AS year_month,
             CASE WHEN sales <= {_quantile("sales", 0.33, "plain")} THEN 'Low'
                  WHEN sales <= {_quantile("sales", 0.66, "plain")} THEN 'Medium'
                  WHEN sales IS NOT NULL THEN 'High'
             END AS sales_category
      FROM plain)"""


def _narrowed_type(name: str, dtype: str) -> str:
    if dtype == "double":
        return (
            f"if(max(abs({name} - CAST({name} AS FLOAT))) > 0.0005, 'double', 'float')"
        )
    if dtype != "bigint":
        return f"'{dtype}'"
    when_clauses = " ".join(
        f"WHEN count(TRY_CAST({name} AS {int_type})) = count({name}) THEN '{int_type}'"
        for int_type in ("tinyint", "smallint", "int")
    )
    return f"CASE {when_clauses} ELSE 'bigint' END"


PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
               count(*) AS row_count, {len(_SHEET_TYPES)} AS column_count,
               count(*) - count({name}) AS missing_count
        FROM {SHEET}"""
    for position, (name, dtype) in enumerate(_SHEET_TYPES.items(), start=1)
)

NARROW_TYPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS original_type,
               {_narrowed_type(name, dtype)} AS narrowed_type,
               if('{name}' IN ('ship_mode', 'segment', 'region', 'category', 'sub_category'),
                  count(DISTINCT {name}), NULL) AS num_categories
        FROM {SHEET}""" for name, dtype in _SHEET_TYPES.items()
)

PREVIEW_ROWS = f"SELECT * FROM {SHEET} ORDER BY ALL NULLS LAST LIMIT 5"

FILL_MISSING_VALUES = f"""
SELECT * EXCLUDE (unnamed_0, row_id) REPLACE (coalesce(postal_code, 5401) AS postal_code)
FROM {SHEET}
"""

CLEANED_SHEET = features_subquery(capped(f"({FILL_MISSING_VALUES})"))

OUTLIERS_CAP = f"SELECT * FROM {capped(SHEET)}"

OUTLIERS_REMOVE = f"""
WITH sheet AS {SHEET}, usual_sales AS (SELECT * FROM sheet WHERE {_within_fences("sales", "sheet")})
SELECT * FROM usual_sales WHERE {_within_fences("profit", "usual_sales")}
"""

CAPPING_EFFECT = f"WITH sheet AS {SHEET}" + " UNION ALL ".join(
    f"""SELECT sub_category, '{name}' AS measure, count({name}) AS num_values,
               count(*) FILTER ({name} < {_fence(name, "lower", "sheet")} - 1e-9) AS num_raised,
               count(*) FILTER ({name} > {_fence(name, "upper", "sheet")} + 1e-9) AS num_lowered,
               coalesce(sum({name}), 0) AS raw_total,
               coalesce(sum({_clipped(name, "sheet")}), 0) AS capped_total
        FROM sheet GROUP BY sub_category""" for name in ("sales", "profit")
)

ENGINEER_FEATURES = f"SELECT * FROM {features_subquery(SHEET)}"

SALES_TIERS = f"""
SELECT unnamed_0, row_id, sales, {_quantile("sales", 0.33, SHEET)} AS low_cut,
       {_quantile("sales", 0.66, SHEET)} AS high_cut, sales_category,
       list_position(['Low', 'Medium', 'High'], sales_category) AS tier_order
FROM {features_subquery(SHEET)}
"""
