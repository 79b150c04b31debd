"""Global row numbers and running totals without a single-partition sort.

Both partition the rows into slices, apply a window function to each slice in parallel, and add
an offset computed from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tillstar.storage import materialize

# Fixed so that row numbers do not depend on cluster size.
NUMBERING_SLICES = 4096


def number_rows(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    after: int = 0,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add a bigint column of consecutive row numbers starting at ``after + 1``.

    ``keys`` must uniquely identify each row. Rows are ordered by ``order_by``, a low-cardinality,
    non-null value such as a delivery number, and then by a hash of their keys. A row's number
    depends only on rows with the same or an earlier ``order_by`` value, never on partitioning,
    so numbering is deterministic across task retries.
    """
    slice_keys = [*order_by, "_slice"]
    sliced = df.withColumn("_slice", pmod(xxhash64(*keys), lit(NUMBERING_SLICES)))
    slice_counts = sliced.groupBy(*slice_keys).agg(count("*").alias("_rows"))
    offsets = slice_counts.withColumn(
        "_offset", _sum_preceding("_rows", ["_slice"], within=order_by)
    )
    if order_by:
        group_counts = slice_counts.groupBy(*order_by).agg(
            F.sum("_rows").alias("_rows")
        )
        group_offsets = group_counts.select(
            *order_by, _sum_preceding("_rows", order_by).alias("_start")
        )
        offsets = offsets.join(group_offsets, list(order_by))
        offsets = offsets.withColumn("_offset", col("_start") + col("_offset"))
    slice_row_number = row_number().over(Window.partitionBy(*slice_keys).orderBy(*keys))
    return sliced.join(offsets, slice_keys).select(
        (col("_offset") + slice_row_number + after).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame, order_by: Column, amounts: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and ``overall_<amount>`` per amount.

    Rows must be unique on ``groups`` and ``order_by``, so aggregate ties first; this also avoids
    partition skew. Group keys must not be null. A large group can span multiple slices.
    """
    slice_keys = [*groups, "_slice"]
    sliced = materialize(
        df.repartitionByRange(*groups, order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*groups)
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            *slice_keys,
            *(
                _sum_preceding(amount, ["_slice"], groups).alias(f"_before_{amount}")
                for amount in amounts
            ),
            *(
                F.sum(amount).over(group_window).alias(f"overall_{amount}")
                for amount in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{amount}": col(f"_before_{amount}")
        + F.sum(amount).over(running_window)
        for amount in amounts
    }
    return (
        sliced.join(offsets, slice_keys)
        .withColumns(running_totals)
        .select(
            *df.columns, *running_totals, *(f"overall_{amount}" for amount in amounts)
        )
    )


def _sum_preceding(
    amount: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Sum ``amount`` over preceding rows. Only used on tables with one row per slice or group."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return zeroifnull(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
