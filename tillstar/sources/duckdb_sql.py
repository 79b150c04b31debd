"""DuckDB SQL reference implementation of extract parsing, used to test the Spark jobs."""

from collections.abc import Mapping

from pyspark.sql.types import DataType

from tillstar.schema import BIGINT, DATE, INT, LINE_TYPES, STAGING_MAX_LENGTHS, TEXT

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Non-empty lines split into unquoted fields. ``fields`` is null if the quoting is malformed.
SPLIT_LINES = f"""(
  SELECT *, if(regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'),
               [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
                FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)],
               NULL) AS fields
  FROM extract_lines
  WHERE line_text <> ''
)"""

FIELD_EXPRESSIONS = {
    name: f"fields[{pos}]" for pos, name in enumerate(LINE_TYPES, start=1)
}


def _value(field: str, data_type: DataType) -> str:
    if data_type == TEXT:
        return field
    if data_type == DATE:
        pattern = r"\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d"
        cast_expr = f"CAST(try_strptime({field}, ['%m/%d/%Y', '%Y-%m-%d']) AS DATE)"
    else:
        pattern = r"-?\d+" if data_type in (INT, BIGINT) else r"-?\d+(\.\d+)?"
        cast_expr = f"TRY_CAST({field} AS {data_type.simpleString()})"
    return f"if(regexp_full_match({field}, '{pattern}'), {cast_expr}, NULL)"


def typed_records(types: Mapping[str, DataType]) -> str:
    """Build a subquery of all records with raw fields and typed values (null if unparseable)."""
    values = ", ".join(
        f"{_value(FIELD_EXPRESSIONS[name], dtype)} AS {name}"
        for name, dtype in types.items()
    )
    return f"(SELECT *, {values} FROM {SPLIT_LINES} WHERE line_no > 1)"


def _first_match_sql(rules: Mapping[str, str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules.items())
        + " END"
    )


CHECKED_RECORDS = f"""(
  SELECT *,
         CASE WHEN len(fields) IS DISTINCT FROM 21 THEN 'malformed'
              WHEN missing IS NOT NULL THEN 'missing_value'
              WHEN bad IS NOT NULL THEN 'bad_value'
              WHEN long IS NOT NULL THEN 'too_long'
         END AS reason,
         if(len(fields) = 21, coalesce(missing, bad, long), NULL) AS column_name
  FROM (
    SELECT *,
      {_first_match_sql({name: f"{field} IS NULL" for name, field in FIELD_EXPRESSIONS.items()})} AS missing,
      {_first_match_sql({name: f"{name} IS NULL" for name in LINE_TYPES})} AS bad,
      {_first_match_sql({name: f"length({name}) > {n}" for name, n in STAGING_MAX_LENGTHS.items()})} AS long
    FROM {typed_records(LINE_TYPES)})
)"""

CSV_REJECT_REPORT = f"""
SELECT file_name, line_no, reason, column_name, line_text
FROM {CHECKED_RECORDS}
WHERE reason IS NOT NULL
"""
