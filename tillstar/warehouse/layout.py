"""Partition and cluster the fact table for data skipping.

Data is partitioned by month and clustered by day, so ``StarSchema.ordered_between`` reads only the
requested date range. Within a day, rows are sorted by customer so that Parquet statistics can skip
pages when filtering by customer. Product and location filters use Bloom filters, and the
low-cardinality ship mode column relies on Parquet dictionary filtering.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import accumulate, zip_longest

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, shiftright, xxhash64

from tillstar.reports.profitability import region_category_sales
from tillstar.schema import BIGINT, FACT, struct_of
from tillstar.session import (
    map_concurrently,
    estimate_partitions,
    create_small_dataframe,
)
from tillstar.storage import materialize, write_table
from tillstar.warehouse import publishing
from tillstar.warehouse.catalog import BLOOM_FILTERS, Warehouse
from tillstar.warehouse.star import (
    DATE_PARTITIONS,
    ORDER_MONTH,
    StarSchema,
    date_partition,
)

# Upper estimate of a fact row's compressed shuffle size; a row is about twice as large in memory.
_SHUFFLED_FACT_BYTES = 64

_DAY_OFFSETS_SCHEMA = struct_of(_day=BIGINT, _rows=BIGINT, _rows_before=BIGINT)


def recluster_live_fact(warehouse: Warehouse) -> None:
    """Recluster the live fact table for all subsequent reports, loads and KPI calls.

    Later loads append to the monthly partitions; rerun this to compact their files. Raises
    ``RuntimeError`` and keeps the original table if the rewritten rows do not match it.
    """
    warehouse.recover_fact()
    original = warehouse.table(FACT)
    get_checksums = cache(_collect_daily_checksums)
    original_files = set(original.inputFiles())

    def validate_checksums(rewritten: DataFrame) -> None:
        current = warehouse.table(FACT)
        # Reuse the original's cached checksums unless a concurrent load has added files.
        facts = [
            original if set(current.inputFiles()) == original_files else current,
            rewritten,
        ]
        for old, new in zip_longest(
            *map_concurrently(warehouse.spark, get_checksums, facts)
        ):
            if old != new:
                raise RuntimeError(
                    f"The rewritten fact differs from the original: {new}, {old}"
                )

    warehouse.rearrange_fact(
        lambda df: _clustered(df, get_checksums(original)), validate_checksums
    )
    publishing.publish_date_range_function(warehouse)


def write_clustered_fact(fact: DataFrame, output: str) -> DataFrame:
    """Write a clustered copy of ``fact`` to ``clustered_fact`` in ``output`` and read it back."""
    clustered = _clustered(fact.withColumn(ORDER_MONTH, date_partition(ORDER_MONTH)))
    partition_columns = [name for name in DATE_PARTITIONS if name in clustered.columns]
    return write_table(
        clustered, output, "clustered_fact", partition_columns, BLOOM_FILTERS
    )


def lay_out_fact(star: StarSchema, output: str) -> DataFrame:
    """Write the clustered fact table and return its sales by region and category.

    Raises ``RuntimeError`` if the totals differ from those of the source fact table.
    """
    clustered = write_clustered_fact(star.fact, output)
    sales_before = region_category_sales(star).withColumnRenamed(
        "total_sales", "sales_before"
    )
    sales_after = region_category_sales(star.with_fact(clustered))
    comparison = materialize(
        sales_after.join(sales_before, ["region", "category"], "full")
    )
    mismatch = comparison.filter(
        ~col("total_sales").eqNullSafe(col("sales_before"))
    ).first()
    if mismatch:
        raise RuntimeError(f"The rewritten fact differs from the original: {mismatch}")
    return comparison.drop("sales_before")


def _clustered(facts: DataFrame, days: Sequence[Row] = ()) -> DataFrame:
    """Range-partition and sort facts. Row counts in ``days`` avoid an extra sampling scan."""
    # The unique key comes last so that rows for one day and customer can be split across tasks.
    keys = ["order_date_key", "customer_key", "sales_key"]
    partition_columns = [name for name in DATE_PARTITIONS if name in facts.columns]
    df = (
        _repartition_by_day_range(facts, days)
        if days
        else facts.repartitionByRange(*keys)
    )
    return df.sortWithinPartitions(*partition_columns, *keys)


def _repartition_by_day_range(facts: DataFrame, days: Sequence[Row]) -> DataFrame:
    """Repartition facts into balanced date ranges, splitting skewed days across partitions."""
    spark = facts.sparkSession
    *offsets, total = accumulate((day.rows for day in days), initial=0)
    ranges = [
        (day.order_date_key, day.rows, pos)
        for day, pos in zip(days, offsets, strict=True)
    ]
    same_day = col("order_date_key").eqNullSafe(col("_day"))
    joined = facts.join(
        broadcast(create_small_dataframe(spark, ranges, _DAY_OFFSETS_SCHEMA)), same_day
    )
    position = col("_rows_before") + pmod(xxhash64("sales_key"), col("_rows"))
    num_partitions = estimate_partitions(spark, total * _SHUFFLED_FACT_BYTES)
    df = joined.select(
        *facts.columns, (position * num_partitions / total).cast("int").alias("_range")
    )
    return df.repartitionById(num_partitions, "_range").drop("_range")


def _collect_daily_checksums(rows: DataFrame) -> list[Row]:
    """Collect row counts and checksums, sorted by order date. The result is small: one row a day."""
    row_hashes = rows.select("order_date_key", xxhash64(*rows.columns).alias("hash"))
    # Summing each half of the hash as an integer is cheaper than summing one wide decimal.
    daily_checksums = row_hashes.groupBy("order_date_key").agg(
        count("*").alias("rows"),
        F.sum(shiftright("hash", 32)).alias("high_sum"),
        F.sum(col("hash") % 2**32).alias("low_sum"),
    )
    return sorted(
        daily_checksums.collect(), key=lambda row: (row[0] is not None, row[0])
    )
