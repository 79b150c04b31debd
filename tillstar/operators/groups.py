"""Per-group operations for heavily skewed grouping keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillstar.session import get_shuffle_partitions

Reducer = Callable[[Column | str], Column]

MAX_SKETCH_SALTS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key. Each task shuffles only one candidate row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: tuple[Reducer, Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    Each aggregate pairs a reducer that can merge its own partial results (``F.sum``, ``F.min`` or
    ``F.max``) with an input column. Groups are salted by a hash of ``spread_by``, which should
    have high cardinality within a group. Only a group's partial aggregates, one per salt, are
    merged in a single task. Keys must not be null.
    """
    salt = pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(reducer(value).alias(name) for name, (reducer, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: reducer(name).over(window) for name, (reducer, _) in aggregates.items()}
    )
    return salted.join(totals, [*keys, "_salt"]).select(*df.columns, *aggregates)


def sketch_salt(df: DataFrame) -> Column:
    """Return a salt to add to the grouping keys in the first stage of a two-stage sketch merge.

    The salt is constant within a partition, so each task still builds one sketch per group while
    the sketches are distributed across reducers. The second stage merges one sketch per salt.
    """
    num_salts = min(MAX_SKETCH_SALTS, get_shuffle_partitions(df.sparkSession))
    return spark_partition_id() % num_salts
