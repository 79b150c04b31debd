"""Date and timestamp expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    raise_error,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    to_date,
    to_timestamp_ntz,
    trim,
    trunc,
    try_to_timestamp,
    upper,
    when,
    year,
)

from tillstar.functions.columns import named

SPREADSHEET_EPOCH = date(1899, 12, 30)

# Regexes for a leading date, mapped to replacements that normalize it to year-month-day.
_DATE_FORMATS = {
    r"\A(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)": "$3-$1-$2",
    r"\A(\d{4})/(\d{1,2})/(\d{1,2})(?!\d)": "$1-$2-$3",
    r"\A(\d{4})(\d\d)(\d\d)(?!\d)": "$1-$2-$3",
}
_TIME = r"[ T]\d{1,2}(:\d\d(:\d\d(\.\d+)?)?)?"
_AM_PM = r"(?i) ?[AP]M\z"
_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d?-\d\d?({_TIME}( ?(?i:[AP]M)|Z|[+-]\d\d:?\d\d)?)?\z"
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def date_from_key(key: Column | str) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return to_date(format_string("%08d", key), "yyyyMMdd")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("int")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, floored: 2 hours across midnight gives 0, -1 hour gives -1."""
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    truncated_days = elapsed.cast("interval day")
    return truncated_days.cast("int") - (elapsed < truncated_days).cast("int")


def try_parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``. Return null if it is blank or invalid.

    Without a Spark datetime ``pattern``, accepts yyyy-M-d, yyyy/M/d, M/d/yyyy or yyyyMMdd,
    optionally followed by a 24-hour or AM/PM time. Other numbers, such as spreadsheet serial
    dates, are treated as invalid.
    """
    text = trim(text)
    if pattern:
        return when(
            try_to_timestamp(text, lit(pattern)).isNotNull(),
            to_timestamp_ntz(text, lit(pattern)),
        )
    normalized = text
    for date_regex, replacement in _DATE_FORMATS.items():
        normalized = regexp_replace(normalized, date_regex, replacement)
    validated = regexp_extract(normalized, _TIMESTAMP_PATTERN, 0)
    timestamp = regexp_replace(validated, _AM_PM, "").try_cast("timestamp_ntz")
    hour = F.hour(timestamp)
    hour_offset = hour % 12 - hour + when(upper(text).endswith("PM"), 12).otherwise(0)
    am_pm_timestamp = when(
        hour.between(1, 12), timestamp_add("HOUR", hour_offset, timestamp)
    )
    return when(text.rlike(_AM_PM), am_pm_timestamp).otherwise(timestamp)


def parse_timestamp(name: str, pattern: str | None = None) -> Column:
    """Parse a column with :func:`try_parse_timestamp`; invalid non-blank values fail the job."""
    text = named(name)
    error_message = concat(lit(f"Column {name} holds text that is not a date: "), text)
    parsed = coalesce(try_parse_timestamp(text, pattern), raise_error(error_message))
    return when(trim(text) != "", parsed)


def spreadsheet_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date. Return null outside the years 1 to 9999."""
    min_serial, max_serial = (
        (bound - SPREADSHEET_EPOCH).days for bound in (date.min, date.max)
    )
    days = when(
        (serial >= min_serial) & (serial < max_serial + 1), floor(serial).cast("int")
    )
    return date_add(lit(SPREADSHEET_EPOCH), days)


def spreadsheet_timestamp(serial: Column) -> Column:
    """Like :func:`spreadsheet_date`, but return a timestamp with millisecond precision."""
    date_col = spreadsheet_date(serial)
    millis = when(date_col.isNotNull(), F.round((serial - floor(serial)) * 86_400_000))
    return timestamp_add(
        "MILLISECOND", millis.cast("bigint"), date_col.cast("timestamp_ntz")
    )
