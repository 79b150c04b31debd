"""Read folders of Excel workbooks. Executors parse the files in parallel; Spark casts the cells.

A sheet is selected by exact name or zero-based index. Row 1 holds the headers, and blank rows are
skipped. Every file is read, regardless of its name or directory depth. Files that are unreadable
or missing the sheet produce no rows and are reported as problems.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    inline,
    isnull,
    lit,
    rint,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegralType

from tillstar.functions.dates import spreadsheet_date, spreadsheet_timestamp
from tillstar.schema import (
    ANALYST_LINE_TYPES,
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from tillstar.sources import file_tasks, xlsx
from tillstar.sources.headers import UNNAMED_PREFIX, make_unique_names
from tillstar.sources.listing import list_files
from tillstar.storage import materialize, write_table

cloudpickle.register_pickle_by_value(xlsx)

# Parsing is slow, so each task gets far fewer bytes than in a regular file scan.
_BYTES_PER_TASK = 4 * 1024 * 1024

# The array columns are parallel arrays with one element per cell.
_DECODED_SCHEMA = struct_of(
    file_name=TEXT,
    sheet_name=TEXT,
    sheet_row=INT,
    column_nos=ArrayType(INT),
    headers=ArrayType(TEXT),
    texts=ArrayType(TEXT),
    numbers=ArrayType(DOUBLE),
    date_flags=ArrayType(BooleanType()),
    problem=TEXT,
    detail=TEXT,
)
_PROBLEM_COLUMNS = ("problem", "detail")
_RAW_ROW_COLUMNS = tuple(
    name
    for name in _DECODED_SCHEMA.names
    if name not in ("file_name", *_PROBLEM_COLUMNS)
)


class SheetReadResult(NamedTuple):
    """Rows read from one sheet of each workbook, plus the failed files and their errors."""

    rows: DataFrame
    problems: DataFrame

    def report_problems(self, output: str) -> DataFrame:
        """Write the ``problem_files`` table to ``output``."""
        return write_table(self.problems, output, "problem_files")


def read_columns(
    spark: SparkSession,
    path: str,
    sheet: str | int,
    types: Mapping[str, DataType] = ANALYST_LINE_TYPES,
) -> SheetReadResult:
    """Read sheets into one table with the given schema, which defaults to the order line schema.

    Headers are matched by name rather than position, after lowercasing and replacing each space or
    hyphen with ``_``. Missing columns, error cells and cells of the wrong type are null.
    """
    columns = [
        _cast_cell(get("texts", index), get("numbers", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(types.items())
    ]
    return _decode_workbooks(spark, path, sheet, list(types), ["sheet_row", *columns])


def read_cells(spark: SparkSession, path: str, sheet: str | int = 0) -> SheetReadResult:
    """Return one row per non-null cell, for sheets whose schema is not known in advance."""
    result = _decode_workbooks(spark, path, sheet)
    return result._replace(rows=_explode_cells(result.rows))


def read_with_inferred_schema(
    spark: SparkSession, path: str, sheet: str | int = 0
) -> SheetReadResult:
    """Read sheets into one table with a column per header that has data, inferring the types.

    Dates are inferred as timestamp, integers with no missing values as bigint, other numbers as
    double, and everything else as string.
    """
    result = _decode_workbooks(spark, path, sheet)
    types = _infer_types(result.rows)

    def extract_column(name: str) -> Column:
        index = array_position("names", name).cast("int") - 1
        text = get("texts", index)
        number = get("numbers", index)
        if types[name] != TEXT:
            return _cast_cell(text, number, types[name])
        timestamp = when(get("date_flags", index), spreadsheet_timestamp(number))
        return coalesce(
            *(
                value.cast(TEXT)
                for value in (text, timestamp, _cast_if_integer(number), number)
            )
        )

    named_df = result.rows.withColumn(
        "names", zip_with("headers", "column_nos", _column_name)
    )
    typed_df = named_df.select(*map(extract_column, types)).toDF(
        *make_unique_names(list(types))
    )
    return result._replace(rows=typed_df)


def _decode_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str | int,
    columns: Sequence[str] = (),
    projection: Sequence[Column | str] = _RAW_ROW_COLUMNS,
) -> SheetReadResult:
    """Parse the workbooks and materialize the result so later reads do not parse them again."""
    files_df = list_files(spark, path)
    total_bytes = files_df.agg(zeroifnull(F.sum("size"))).first()[0]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return xlsx.decode_files(
            file_tasks.read_contents(path_batches), sheet, columns, arrow_schema
        )

    decoded_df = (
        files_df.select("file_path", "file_name")
        .repartition(num_tasks)
        .mapInArrow(decode, _DECODED_SCHEMA)
    )
    materialized_df = materialize(
        decoded_df.select("file_name", *projection, *_PROBLEM_COLUMNS)
    )
    return SheetReadResult(
        rows=materialized_df.where(isnull("problem")).drop(*_PROBLEM_COLUMNS),
        problems=materialized_df.select("file_name", *_PROBLEM_COLUMNS).dropna(
            subset="problem"
        ),
    )


def _explode_cells(df: DataFrame) -> DataFrame:
    text, number = col("texts"), col("numbers")
    exploded_cells = inline(
        arrays_zip("column_nos", "headers", "texts", "numbers", "date_flags")
    )
    return (
        df.select("file_name", "sheet_name", "sheet_row", exploded_cells)
        .where(text.isNotNull() | number.isNotNull())
        .withColumn("date_value", when(col("date_flags"), spreadsheet_date(number)))
        .select(
            "file_name",
            "sheet_name",
            "sheet_row",
            col("column_nos").alias("column_no"),
            _column_name(col("headers"), col("column_nos")).alias("column_name"),
            text.alias("text_value"),
            when(isnull("date_value"), number).alias("number_value"),
            "date_value",
        )
    )


def _infer_types(df: DataFrame) -> dict[str, DataType]:
    cell_count = count("*")
    type_index = (
        when(count("date_value") == cell_count, 0)
        .when(
            count(_cast_if_integer(col("number_value")))
            == greatest(cell_count, lit(df.count())),
            1,
        )
        .when(count("number_value") == cell_count, 2)
        .otherwise(3)
    )
    columns = (
        _explode_cells(df)
        .groupBy("column_name")
        .agg(F.min("column_no").alias("column_no"), type_index.alias("kind"))
        .orderBy("column_no", "column_name")
        .take(xlsx.MAX_COLUMNS + 1)
    )
    if len(columns) > xlsx.MAX_COLUMNS:
        raise ValueError(
            "The sheets have too many headers for one table; read the cells."
        )
    return {
        name: (TIMESTAMP, BIGINT, DOUBLE, TEXT)[type_index]
        for name, _, type_index in columns
    }


def _column_name(header: Column, column_no: Column) -> Column:
    return coalesce(header, concat(lit(UNNAMED_PREFIX), (column_no - 1).cast(TEXT)))


def _cast_if_integer(number: Column) -> Column:
    return when(number == rint(number), number.try_cast(BIGINT))


def _cast_cell(text: Column, number: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return text
    if isinstance(data_type, IntegralType):
        return _cast_if_integer(number).try_cast(data_type)
    converters = {DATE: spreadsheet_date, TIMESTAMP: spreadsheet_timestamp}
    return (
        converters[data_type](number)
        if data_type in converters
        else number.try_cast(data_type)
    )
