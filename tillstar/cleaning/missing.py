"""Handle missing values and drop exported index columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nanvl

from tillstar.functions.columns import named

# Row index columns added by exports, as both raw headers and normalized column names.
INDEX_COLUMNS = ("Unnamed: 0", "Row ID", "unnamed_0", "row_id")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return df.withColumns(
        {
            name: nanvl(named(name), lit(None).cast(dtype))
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop the index columns that are present."""
    return df.drop(*INDEX_COLUMNS)


def fill_constants(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill missing values in the given columns, preserving types. Absent columns are skipped."""
    return nan_to_null(df).withColumns(
        {
            field.name: coalesce(
                named(field.name), lit(fill_values[field.name]).cast(field.dataType)
            )
            for field in df.schema
            if field.name in fill_values
        }
    )


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, object] | None = None
) -> DataFrame:
    """Drop the index columns and fill missing values from ``fill_values``. No row is dropped."""
    return fill_constants(drop_index_columns(df), fill_values or {})
