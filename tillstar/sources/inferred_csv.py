"""Schema inference and parsing for CSV files with a header but no declared schema.

A column is ``bigint`` if every value is a 64-bit integer, ``double`` if every value is a decimal
number or empty, and ``string`` otherwise. Leading zeros and spaces around numbers are ignored,
and dates remain strings. Records that do not match their header are rejected and reported by
:func:`find_rejected_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillstar.functions.columns import prevent_inlining
from tillstar.functions.csv_fields import split_record
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import with_running_totals
from tillstar.sources.headers import make_unique_names
from tillstar.storage import materialize

# Value kinds, from narrowest to widest. The widest kind in a column determines its type.
_WHOLE, _EMPTY, _DECIMAL, _WORDS = range(4)
_TYPE_OF_KIND = ["bigint", "double", "double", "string"]

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the inferred type, row count and missing count for each column of each file.

    Expects numbered ``lines``. Values are aggregated by record field count before the join with
    the headers, so no raw lines are shuffled. Files without a parseable header are omitted.
    """
    columns = _parse_headers(lines, "file_path", "file_name").select(
        "file_path", "file_name", size("header").alias("width"), posexplode("header")
    )
    column_stats = _count_value_kinds(_parse_records(lines), "file_path")
    return columns.join(column_stats, ["file_path", "width", "pos"], "left").select(
        "file_name",
        (col("pos") + 1).alias("position"),
        col("col").alias("column_name"),
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
        zeroifnull("row_count").alias("row_count"),
        zeroifnull("missing_count").alias("missing_count"),
    )


def parse_typed_table(lines: DataFrame) -> DataFrame:
    """Parse files with identical headers into a single DataFrame with an inferred schema."""
    header_lines = lines.filter(col("line_no") == 1)
    headers = (
        header_lines.select(_fields(col("line_text")).alias("texts")).distinct().take(2)
    )
    if len(headers) != 1 or headers[0]["texts"] is None:
        raise ValueError("The files must have one and the same readable header line.")
    names = make_unique_names(headers[0]["texts"])
    records = _parse_records(lines).filter(size("texts") == len(names))
    types = dict(_count_value_kinds(records).select("pos", "inferred_type").collect())
    columns = [
        nullif(get("texts", index), lit(""))
        .cast(types.get(index, "string"))
        .alias(name)
        for index, name in enumerate(names)
    ]
    return records.select(*columns)


def parse_typed_cells(lines: DataFrame) -> DataFrame:
    """Parse files with different schemas into one row per field, inferring types per file.

    ``row_index`` is the zero-based index among a file's valid records. Each value is stored in
    ``bigint_value``, ``double_value`` or ``string_value``, according to its column's type.
    """
    valid = _with_header(_parse_records(lines), lines).filter(
        size("texts") == size("header")
    )
    valid = materialize(
        valid.select("file_path", "line_no", "texts", lit(1).alias("one"))
    )
    type_list = sort_array(collect_list(struct("pos", "inferred_type")))[
        "inferred_type"
    ]
    types = (
        _count_value_kinds(valid, "file_path")
        .groupBy("file_path")
        .agg(type_list.alias("types"))
    )
    schemas = materialize(
        types.join(_parse_headers(lines, "file_path", "file_name"), "file_path")
    )
    numbered = with_running_totals(valid, col("line_no"), ["one"], groups=["file_path"])
    records = lookup_join(
        numbered, schemas, ["file_path"], ["line_no"], keys_like=valid
    )
    inferred_type = get("types", "pos")
    text = nullif(col("col"), lit(""))
    return records.select("*", posexplode("texts")).select(
        "file_name",
        (col("running_one") - 1).alias("row_index"),
        (col("pos") + 1).alias("position"),
        get("header", "pos").alias("column_name"),
        inferred_type.alias("inferred_type"),
        *(
            when(inferred_type == type_name, text)
            .cast(type_name)
            .alias(f"{type_name}_value")
            for type_name in dict.fromkeys(_TYPE_OF_KIND)
        ),
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, reason, line_text`` for each rejected line.

    A file without a parseable header is reported once, as ``no_header``. Records are rejected for
    an ``unclosed_quote``, other ``broken_quoting``, or a ``field_count`` mismatch with the header.
    """
    text = col("line_text")
    is_header = col("line_no") == 1
    quote_error = when(regexp_count(text, lit('"')) % 2 == 1, "unclosed_quote")
    reason = (
        when(isnull("header"), when(is_header, "no_header"))
        .when(isnull("texts"), quote_error.otherwise("broken_quoting"))
        .when(size("texts") != size("header"), "field_count")
    )
    parsed = lines.filter(is_header | (text != "")).withColumn(
        "texts", prevent_inlining(_fields(text))
    )
    validated = _with_header(parsed, lines).select(
        "file_name", "line_no", reason.alias("reason"), text
    )
    return validated.dropna(subset="reason")


def _with_header(df: DataFrame, lines: DataFrame) -> DataFrame:
    headers = materialize(_parse_headers(lines, "file_path").dropna())
    return lookup_join(df, headers, ["file_path"], ["line_no"], "left", keys_like=lines)


def _fields(line: Column) -> Column:
    return when(line != "", split_record(line))


def _parse_headers(lines: DataFrame, *key_cols: str) -> DataFrame:
    header_lines = _with_split_fields(lines.filter(col("line_no") == 1))
    return header_lines.select(*key_cols, col("texts").alias("header")).distinct()


def _parse_records(lines: DataFrame) -> DataFrame:
    return _with_split_fields(lines.filter(col("line_no") > 1))


def _with_split_fields(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    return lines.filter(line != "").withColumn(
        "texts", prevent_inlining(split_record(line))
    )


def _infer_value_kind(text: Column) -> Column:
    return (
        when(text == "", _EMPTY)
        # Fast path to skip the regexes: any character that can start a number sorts before ":".
        .when(text >= ":", _WORDS)
        .when(
            text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), _WHOLE
        )
        .when(text.rlike(_DECIMAL_PATTERN), _DECIMAL)
        .otherwise(_WORDS)
    )


def _count_value_kinds(records: DataFrame, *group_cols: str) -> DataFrame:
    """Compute column types and counts, pre-aggregating records by value kinds before exploding."""
    kind, count = col("col"), col("count")
    return (
        records.groupBy(
            *group_cols, transform("texts", _infer_value_kind).alias("kinds")
        )
        .count()
        .select(*group_cols, "count", size("kinds").alias("width"), posexplode("kinds"))
        .groupBy(*group_cols, "width", "pos")
        .agg(
            get(lit(_TYPE_OF_KIND), F.max(kind)).alias("inferred_type"),
            F.sum(count).alias("row_count"),
            F.sum(when(kind == _EMPTY, count)).alias("missing_count"),
        )
    )
