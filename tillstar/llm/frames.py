"""Helpers for reading corpus tables and joining results to DataFrames with arbitrary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillstar.operators.joins import estimate_size_bytes, lookup_join
from tillstar.sources.tables import table_path

# Tables of this size tend to be a single Parquet row group, which only one task can read.
_REPARTITION_SIZE_RANGE = range(1024 * 1024, 16 * 1024 * 1024)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table from ``data_dir``, repartitioning small tables across all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    if estimate_size_bytes(df) in _REPARTITION_SIZE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def null_safe_key(*parts: Column) -> Column:
    """Combine columns into a ``key`` struct for null-safe joins and grouping."""
    return struct(*(part.alias(f"part{n}") for n, part in enumerate(parts))).alias(
        "key"
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, spread_by: Column | None = None
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add its other columns to ``df``.

    Unmatched rows get nulls. If the join key may be skewed, pass a ``spread_by`` column that
    distinguishes rows with the same key so they can be salted.
    """
    packed_cols = [struct("*").alias("_row"), key.alias("key")]
    if spread_by is None:
        joined = df.select(*packed_cols).join(lookup_df, "key", "left")
    else:
        keyed = df.select(*packed_cols, spread_by.alias("_spread"))
        joined = lookup_join(keyed, lookup_df, ["key"], ["_spread"], "left")
    lookup_cols = [name for name in lookup_df.columns if name != "key"]
    passthrough_cols = [
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in lookup_cols
    ]
    return joined.select(*passthrough_cols, *lookup_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
