"""Column profiling and row previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get

from tillstar.cleaning.missing import nan_to_null
from tillstar.functions.columns import explode_records, named


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, missing count and the table's shape."""
    non_null_counts = array(*(count(named(name)) for name in df.columns))
    counts_df = nan_to_null(df).agg(
        count("*").alias("rows"), non_null_counts.alias("filled")
    )
    return counts_df.select(
        explode_records(
            {
                "column_name": name,
                "position": index + 1,
                "data_type": dtype,
                "row_count": col("rows"),
                "column_count": len(df.columns),
                "missing_count": col("rows") - get("filled", index),
            }
            for index, (name, dtype) in enumerate(df.dtypes)
        )
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Other columns break ties for determinism."""
    sort_keys = [order_by, *(name for name in df.columns if name != order_by)]
    return (
        nan_to_null(df)
        .orderBy(*(named(name).asc_nulls_last() for name in sort_keys))
        .limit(n)
    )
