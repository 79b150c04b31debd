"""Downcast numeric columns to their narrowest safe types to reduce storage and scan size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, when, zeroifnull

from tillstar.cleaning.missing import nan_to_null
from tillstar.functions.columns import explode_records, named
from tillstar.schema import BIGINT, TEXT, struct_of
from tillstar.session import create_small_dataframe

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
MAX_FLOAT_ERROR = 0.0005

_REPORT_SCHEMA = struct_of(
    column_name=TEXT, original_type=TEXT, narrowed_type=TEXT, num_categories=BIGINT
)


def infer_narrowest_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest safe type of each integer and double column in a single scan.

    A double narrows to a float if no value's absolute rounding error exceeds ``MAX_FLOAT_ERROR``.
    """
    type_exprs = {
        name: (
            _narrowest_float(named(name))
            if dtype == "double"
            else _narrowest_integer(named(name))
        )
        for name, dtype in df.dtypes
        if dtype == "double" or dtype in INTEGER_BITS
    }
    if not type_exprs:
        return {}
    return dict(
        zip(type_exprs, nan_to_null(df).agg(*type_exprs.values()).first(), strict=True)
    )


def downcast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast integer and double columns to their narrowest safe types.

    String columns are unchanged: Parquet already dictionary-encodes low-cardinality columns.
    """
    target_types = infer_narrowest_types(df)
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in target_types.items()}
    )


def narrowing_report(
    original_df: DataFrame, narrowed_df: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Report each column's original and narrowed type, and its cardinality if categorical."""
    cardinalities = {
        name: 0 for name in categorical_columns if name in narrowed_df.columns
    }
    if cardinalities:
        unpivot_expr = explode_records(
            {"name": name, "value": named(name).cast("string")}
            for name in cardinalities
        )
        counts_df = (
            nan_to_null(narrowed_df)
            .select(unpivot_expr)
            .groupBy("name")
            .agg(count_distinct("value"))
        )
        cardinalities.update(counts_df.collect())
    narrowed_types = dict(narrowed_df.dtypes)
    rows = [
        (name, dtype, narrowed_types[name], cardinalities.get(name))
        for name, dtype in original_df.dtypes
    ]
    return create_small_dataframe(original_df.sparkSession, rows, _REPORT_SCHEMA)


def _narrowest_integer(column: Column) -> Column:
    min_value = zeroifnull(F.min(column))
    max_value = zeroifnull(F.max(column))
    candidate_types = [
        when(
            (min_value >= -(2 ** (bits - 1))) & (max_value <= 2 ** (bits - 1) - 1),
            dtype,
        )
        for dtype, bits in INTEGER_BITS.items()
    ]
    return coalesce(*candidate_types)


def _narrowest_float(column: Column) -> Column:
    as_float = column.cast("float").cast("double")
    max_error = F.max(when(as_float != column, F.abs(as_float - column)))
    return when(max_error > MAX_FLOAT_ERROR, "double").otherwise("float")
