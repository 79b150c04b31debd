"""Pearson correlations for multiple columns in a single scan.

Correlations use pairwise-complete observations. The scan computes moments per null pattern, and
each column pair then pools the moments of the patterns in which both columns are non-null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    isnull,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillstar.cleaning.missing import nan_to_null
from tillstar.exploration.statistics import MEASURES
from tillstar.functions.columns import named
from tillstar.schema import INT, TEXT, struct_of
from tillstar.session import create_small_dataframe


def correlation_matrix(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return ``column_a``, ``column_b`` and ``correlation`` for every ordered pair of columns.

    The correlation is null if either column is constant over the pairwise-complete rows; Spark's
    ``corr`` would raise an error in that case.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    index_by_pair = {frozenset(pair): index for index, pair in enumerate(pairs)}
    matrix = create_small_dataframe(
        df.sparkSession,
        [
            (a, b, index_by_pair[frozenset((a, b))])
            for a, b in product(columns, repeat=2)
        ],
        struct_of(column_a=TEXT, column_b=TEXT, pair=INT),
    )
    r = col("r")
    # Correct for floating-point error: keep the diagonal at exactly 1 and clamp to [-1, 1].
    needs_clamp = (col("column_a") == col("column_b")) | (F.abs(r) > 1)
    return matrix.join(
        _pooled_correlations(_moments_by_null_pattern(df, columns, pairs)),
        "pair",
        "left",
    ).select(
        "column_a",
        "column_b",
        when(needs_clamp, signum(r)).otherwise(r).alias("correlation"),
    )


def _moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    values = {name: named(name).cast("double") for name in columns}
    col_stats = {
        name: struct(
            F.sum(value).alias("total"),
            var_pop(value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        for name, value in values.items()
    }
    pair_stats = [
        struct(
            lit(index).alias("pair"),
            col_stats[a].alias("x"),
            col_stats[b].alias("y"),
            (
                col_stats[a]["variance"] if a == b else covar_pop(values[a], values[b])
            ).alias("xy"),
        )
        for index, (a, b) in enumerate(pairs)
    ]
    null_mask = sum(
        isnull(v).cast("bigint") * 2**bit for bit, v in enumerate(values.values())
    )
    return (
        nan_to_null(df)
        .groupBy(null_mask.alias("pattern"))
        .agg(count("*").alias("rows"), array(*pair_stats).alias("pairs"))
        .select("rows", inline("pairs"))
        .dropna(subset="xy")
    )


def _pooled_correlations(moments_df: DataFrame) -> DataFrame:
    """Compute each pair's ``r`` by combining within-pattern and between-pattern (co)variances."""
    window = Window.partitionBy("pair")
    row_count = col("rows")

    def mean_offset(sum_col: str) -> Column:
        return col(sum_col) / row_count - F.sum(sum_col).over(window) / F.sum(
            row_count
        ).over(window)

    def comoment(covariance: str, offset_a: str, offset_b: str) -> Column:
        return F.sum(row_count * (col(covariance) + col(offset_a) * col(offset_b)))

    denominator = sqrt(comoment("x.variance", "dx", "dx")) * sqrt(
        comoment("y.variance", "dy", "dy")
    )
    has_variance = (F.min("x.low") < F.max("x.high")) & (
        F.min("y.low") < F.max("y.high")
    )
    return (
        moments_df.withColumns(
            {"dx": mean_offset("x.total"), "dy": mean_offset("y.total")}
        )
        .groupBy("pair")
        .agg(
            when(
                has_variance, try_divide(comoment("xy", "dx", "dy"), denominator)
            ).alias("r")
        )
    )
