"""Exact distinct counts for all subtotals of a cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_get,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)


def count_distinct_cube(
    df: DataFrame, dims: Sequence[str], entity_col: str, output_col: str
) -> DataFrame:
    """Compute ``df.cube(*dims).agg(count_distinct(entity_col))``, shuffling entities only once.

    Each entity is reduced to its set of finest-grain cells, and entities with identical sets are
    counted together before each set is expanded into subtotals. A set is never larger than the
    result, regardless of the entity's row count. Dimension values must not be null.
    """
    cell_sets = (
        df.groupBy(entity_col)
        .agg(sort_array(collect_set(struct(*dims))).alias("cells"))
        .groupBy("cells")
        .agg(count(entity_col).alias(output_col))
        .withColumn("shown", explode(sequence(lit(0), lit(2 ** len(dims) - 1))))
    )

    def roll_up_cell(cell: Column) -> Column:
        return struct(
            *(
                when(bit_get("shown", lit(bit)) == 1, cell[dim]).alias(dim)
                for bit, dim in enumerate(dims)
            )
        )

    subtotals = array_distinct(transform("cells", roll_up_cell))
    return (
        cell_sets.select(inline(subtotals), output_col)
        .groupBy(*dims)
        .agg(F.sum(output_col).alias(output_col))
    )
