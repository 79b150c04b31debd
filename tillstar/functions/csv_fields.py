"""Strict CSV field parsing.

Spark's CSV reader tolerates malformed quotes and its casts accept strings such as ``' 1e3'``. Loads
must report these records rather than coerce them, so fields are split and validated with regexes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_WHOLE_NUMBER = r"\A-?[0-9]++\z"
_DECIMAL_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def split_record(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    unquoted_fields = when(line.rlike(_RECORD), transform(fields, _unquote))
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def is_number(text: Column, data_type: DataType) -> Column:
    """Check for digits with an optional minus sign, allowing a fraction for non-integral types."""
    return text.rlike(
        _WHOLE_NUMBER if isinstance(data_type, IntegralType) else _DECIMAL_NUMBER
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. Return null if it is empty, malformed or out of range.

    Dates must be valid and formatted as M/d/yyyy or yyyy-MM-dd. Decimals round half away from zero.
    """
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    if isinstance(data_type, DateType):
        normalized = regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
        is_date = text.rlike(f"{_MONTH_FIRST_DATE}|{_ISO_DATE}")
        return when(is_date, normalized.try_cast(data_type))
    return when(is_number(text, data_type), text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
