"""Restore referential integrity so that report joins do not drop fact rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, zeroifnull

from tillstar.functions.dates import date_from_key
from tillstar.functions.money import TOTAL_TYPE, sum_line_amounts
from tillstar.session import map_concurrently
from tillstar.storage import materialize
from tillstar.warehouse.audits import count_orphaned_facts
from tillstar.warehouse.catalog import LOADED_AT, Warehouse
from tillstar.warehouse.dimensions import DATE, DIMENSIONS, Dimension

UNKNOWN = "(unknown)"


def repair_orphans(warehouse: Warehouse) -> dict[str, int]:
    """Insert the dimension members that orphaned facts reference and return the count per table.

    Date attributes are derived from the date key. Other members are placeholders with string
    columns set to ``(unknown)``; the first natural key column also includes the surrogate key.
    Existing rows are never modified, so an interrupted repair can be completed by rerunning it.
    Raises ``RuntimeError`` if any orphaned facts remain.
    """
    warehouse.refresh().recover_fact()
    counts = map_concurrently(
        warehouse.spark, partial(_add_missing_members, warehouse), DIMENSIONS
    )
    if (
        violations := count_orphaned_facts(warehouse.star())
        .filter(col("orphan_rows") > 0)
        .collect()
    ):
        raise RuntimeError(f"Some facts still lack a member: {violations}")
    return {
        dimension.table: count
        for dimension, count in zip(DIMENSIONS, counts, strict=True)
    }


def get_member_usage(warehouse: Warehouse) -> DataFrame:
    """Return each dimension member's fact count and sales, and whether a job inserted it.

    The date dimension is joined on the order date.
    """

    def compute_usage(dimension: Dimension) -> DataFrame:
        foreign_key = col(_get_foreign_keys(dimension)[0]).alias(dimension.key)
        aggregates = F.count("*").alias("facts"), sum_line_amounts("sales").alias(
            "sales"
        )
        usage_df = warehouse.star().fact.groupBy(foreign_key).agg(*aggregates)
        return (
            warehouse.stored(dimension.table)
            .join(usage_df, dimension.key, "left")
            .select(
                lit(dimension.table).alias("table_name"),
                col(dimension.key).alias("member_key"),
                col(LOADED_AT).isNotNull().alias("is_new"),
                (
                    "full_date"
                    if dimension is DATE
                    else lit(None).cast("date").alias("full_date")
                ),
                zeroifnull("facts").alias("num_facts"),
                zeroifnull("sales").cast(TOTAL_TYPE).alias("total_sales"),
            )
        )

    return reduce(DataFrame.unionByName, map(compute_usage, DIMENSIONS))


def _get_foreign_keys(dimension: Dimension) -> list[str]:
    return ["order_date_key", "ship_date_key"] if dimension is DATE else [dimension.key]


def _add_missing_members(warehouse: Warehouse, dimension: Dimension) -> int:
    dim_df = warehouse.table(dimension.table)
    key = dimension.key
    fact_keys = warehouse.star().fact.select(
        explode(array(*_get_foreign_keys(dimension))).alias(key)
    )
    missing_keys = materialize(fact_keys.distinct().join(dim_df, key, "left_anti"))
    if missing_keys.isEmpty():
        return 0
    if dimension is DATE:
        members = DATE.with_keys(
            missing_keys.select(date_from_key(key).alias("full_date")), highest_key=0
        )
    else:
        defaults = dict.fromkeys(
            [*dimension.natural_key, *dimension.attributes], lit(UNKNOWN)
        )
        members = missing_keys.withColumns(
            defaults
            | {dimension.natural_key[0]: _build_placeholder_label(dimension, dim_df)}
        )
    return warehouse.append(dimension.table, members)


def _build_placeholder_label(dimension: Dimension, dim_df: DataFrame) -> Column:
    """Build ``(unknown) #<key>``, adding ``#`` signs while it could collide with another member."""
    natural_key = col(dimension.natural_key[0])
    key = col(dimension.key).cast("string")
    prefix = f"{UNKNOWN} "
    while True:
        prefix += "#"
        label = concat(lit(prefix), key)
        if dim_df.filter(
            natural_key.startswith(prefix) & (natural_key != label)
        ).isEmpty():
            return label
