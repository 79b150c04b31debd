"""Parse, validate and stage CSV extracts of order lines.

The first line of each file is the header, and empty lines are skipped. Each remaining line is one
record, with fields mapped to the order line columns by position. Fields may be double-quoted,
with ``""`` escaping a quote. Whitespace is not trimmed, and a bad line never affects other lines.
Use ``multiline`` when quoted fields contain line breaks; in that mode, an unmatched quote corrupts
all records up to the next unmatched quote.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, NumericType

from tillstar.functions.columns import prevent_inlining
from tillstar.functions.csv_fields import parse_field, is_number, split_record
from tillstar.schema import ANALYST_LINE_TYPES, LINE_TYPES, STAGING_MAX_LENGTHS, TEXT
from tillstar.sources.lines import number_lines, read_lines, scan_lines
from tillstar.storage import materialize, write_tables

REJECT_COLUMNS = ("file_name", "line_no", "reason", "column_name", "line_text")

_TEXTS = "_texts"


class BadRecordError(ValueError):
    """Raised in strict mode when an extract contains a record that cannot be staged."""


@dataclass(frozen=True)
class RecordFormat:
    """Ordered field types and validation rules for a record.

    A lenient format rejects only malformed records and unparseable dates and numbers. Empty
    fields and numbers that overflow their type become null.
    """

    types: Mapping[str, DataType]
    limits: Mapping[str, int]
    lenient: bool = False

    @property
    def parsed_columns(self) -> list[str]:
        """Names of the date and numeric columns."""
        return [name for name, data_type in self.types.items() if data_type != TEXT]

    def text_of(self, name: str) -> Column:
        """Return a column's raw, unquoted value. Only available during parsing."""
        return get(_TEXTS, list(self.types).index(name))


STAGING_FORMAT = RecordFormat(LINE_TYPES, STAGING_MAX_LENGTHS)
UNLIMITED_FORMAT = RecordFormat(LINE_TYPES, limits={}, lenient=True)
ANALYST_FORMAT = RecordFormat(ANALYST_LINE_TYPES, limits={}, lenient=True)


class StagedExtracts(NamedTuple):
    """Staging output tables: valid order lines and rejected records."""

    lines: DataFrame
    rejects: DataFrame


def parse_lines(
    lines: DataFrame, record_format: RecordFormat = STAGING_FORMAT
) -> DataFrame:
    """Parse ``line_text`` into typed columns, setting ``reason`` and ``column_name`` if invalid.

    ``reason`` is the first failed check, in the order ``malformed``, ``missing_value``,
    ``bad_value``, ``too_long``. ``column_name`` is the first column that fails that check.
    """
    types = record_format.types
    values = {
        name: parse_field(record_format.text_of(name), types[name]) for name in types
    }
    return (
        lines.withColumn(_TEXTS, split_record(col("line_text")))
        .withColumns({name: values[name] for name in record_format.parsed_columns})
        .withColumn("_fault", _first_validation_error(record_format))
        .withColumn("_fault", prevent_inlining(col("_fault")))
        .withColumns({name: values[name] for name in types if types[name] == TEXT})
        .select(*lines.columns, *types, "_fault.reason", "_fault.column_name")
    )


def load_no_from_path() -> Column:
    """Extract the load number from the innermost ``load_no=<n>`` folder in ``file_path``."""
    return regexp_extract("file_path", r".*/load_no=(-?\d+)/", 1).try_cast("int")


def with_load_no(df: DataFrame) -> DataFrame:
    """Add ``load_no`` using :func:`load_no_from_path`, defaulting to 1."""
    return df.withColumn("load_no", coalesce(load_no_from_path(), lit(1)))


def read_records(
    spark: SparkSession,
    path: str,
    record_format: RecordFormat = STAGING_FORMAT,
    load_nos: Collection[int] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read valid and invalid records, with line numbers, from a file, folder or glob.

    Records are filtered to ``load_nos`` if given, parsed once and materialized, partitioned by
    ``load_no``. Only invalid records retain their ``line_text``.
    """

    def filter_and_parse(lines: DataFrame) -> DataFrame:
        lines = with_load_no(lines)
        if load_nos is not None:
            lines = lines.filter(col("load_no").isin(*load_nos))
        return parse_lines(lines, record_format).withColumn(
            "line_text", when(col("reason").isNotNull(), col("line_text"))
        )

    if multiline:
        records = read_lines(spark, path, multiline).filter(_is_record())
        return materialize(filter_and_parse(records), partition_by=["load_no"])
    return number_lines(filter_and_parse(scan_lines(spark, path)), ["load_no"]).filter(
        _is_record()
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, with their source file name."""
    valid = records.filter(col("reason").isNull())
    return valid.drop("file_path", "line_no", "line_text", "reason", "column_name")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the source location, validation error and raw text of each rejected record."""
    return records.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def build_reject_report(lines: DataFrame) -> DataFrame:
    """Validate rows of ``file_name``, ``line_no`` and ``line_text`` and return the rejects."""
    return get_rejected_records(parse_lines(lines.filter(_is_record())))


def stage_extracts(
    spark: SparkSession,
    path: str,
    output_dir: str,
    strict: bool = False,
    multiline: bool = False,
) -> StagedExtracts:
    """Write the extracts at ``path`` to the ``staged`` and ``rejects`` tables in ``output_dir``.

    With ``strict``, any invalid record raises :class:`BadRecordError` before anything is written.
    """
    records = read_records(spark, path, multiline=multiline)
    tables = {
        "staged": get_valid_records(records),
        "rejects": get_rejected_records(records),
    }
    if strict and (reject := tables["rejects"].orderBy("file_name", "line_no").first()):
        column = f" in {reject.column_name}" if reject.column_name else ""
        raise BadRecordError(
            f"{reject.file_name}, line {reject.line_no}: {reject.reason}{column}"
        )
    return StagedExtracts(*write_tables(tables, output_dir).values())


def _first_validation_error(record_format: RecordFormat) -> Column:
    """Return the first error's ``reason`` and ``column_name``. Expects parsed dates and numbers."""
    types = record_format.types
    parsed_cols = record_format.parsed_columns

    def build_error(reason: str, column_name: Column) -> Column:
        return struct(lit(reason).alias("reason"), column_name.alias("column_name"))

    def find_error(
        reason: str, names: Iterable[str], values: Column, target: object = True
    ) -> Column:
        position = array_position(values, target).cast("int")
        return when(
            position > 0, build_error(reason, get(lit(list(names)), position - 1))
        )

    def is_invalid(name: str) -> Column:
        text = record_format.text_of(name)
        if record_format.lenient and isinstance(types[name], NumericType):
            return (text != "") & ~is_number(text, types[name])
        return (text != "") & isnull(name)

    is_malformed = ~array_size(_TEXTS).eqNullSafe(len(types))
    errors = [when(is_malformed, build_error("malformed", lit(None).cast(TEXT)))]
    if not record_format.lenient:
        errors.append(find_error("missing_value", types, col(_TEXTS), target=""))
    errors.append(
        find_error("bad_value", parsed_cols, array(*map(is_invalid, parsed_cols)))
    )
    if record_format.limits:
        max_lengths = lit([record_format.limits.get(name) for name in types])
        is_too_long = zip_with(
            _TEXTS, max_lengths, lambda text, limit: length(text) > limit
        )
        errors.append(find_error("too_long", types, is_too_long))
    return coalesce(*errors)


def _is_record() -> Column:
    return (col("line_no") > 1) & ~col("line_text").eqNullSafe("")
