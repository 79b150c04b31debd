from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exp, lit, randn, sqrt

from tests.support import assert_rank_within_tolerance, executed_plan, rows_read
from tillstar.operators.quantiles import (
    TrimmedQuantileTable,
    approx_quantiles,
    exact_quantiles,
    grouped_quantiles,
    value_distribution,
)
from tillstar.schema import BIGINT, DOUBLE, TEXT, struct_of
from tillstar.session import create_small_dataframe

PROBABILITIES = (0, 0.25, 0.33, 0.5, 0.66, 0.75, 1)


def column(spark, numbers):
    return create_small_dataframe(
        spark, [(number,) for number in numbers], struct_of(x=DOUBLE)
    )


def assert_neighbours_match_sorted_values(spark, numbers):
    actual = exact_quantiles(column(spark, numbers), {"x": PROBABILITIES})["x"]
    sorted_values = sorted(x for x in numbers if x is not None and not math.isnan(x))
    assert actual.count == len(sorted_values)
    assert set(actual.at) == (set(PROBABILITIES) if sorted_values else set())
    for p, quantile in actual.at.items():
        rank, hundredths = divmod(round(p * 100) * (len(sorted_values) - 1), 100)
        assert quantile.below == sorted_values[rank]
        assert quantile.above == sorted_values[rank + bool(hundredths)]
        assert quantile.fraction == hundredths / 100


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats() | st.floats(1, 1.001), max_size=60))
def test_exact_quantiles_handle_arbitrary_doubles(spark, numbers):
    assert_neighbours_match_sorted_values(spark, numbers)


@pytest.mark.parametrize(
    "numbers",
    [
        pytest.param(
            [1 + n * 2.0**-52 for n in range(999)] + [1.001, 1 + 1e-8], id="last bit"
        ),
        pytest.param([n * 5e-324 for n in range(-300, 700)], id="subnormal"),
        pytest.param(
            [7.0] * 4000 + [7 + n / 1e6 for n in range(-4000, 4000)], id="hot value"
        ),
        pytest.param(
            list(np.random.default_rng(0).standard_cauchy(20_000)), id="heavy tails"
        ),
    ],
)
def test_exact_quantiles_handle_data_needing_many_refinement_passes(spark, numbers):
    assert_neighbours_match_sorted_values(spark, numbers)


def test_exact_quantiles_interpolate_each_column_independently(spark):
    df = spark.range(1, 5).select(col("id").alias("a.b"), (col("id") * -10).alias("c"))
    actual = exact_quantiles(df, {"a.b": [0.25], "c": [0.5]})
    assert (actual["a.b"].at[0.25].value, actual["c"].at[0.5].value) == (1.75, -25)


def test_exact_quantiles_apply_weights_and_bounds(spark):
    rows = [(n / 7, n % 5 + 1) for n in range(-50, 200)]
    df = create_small_dataframe(spark, rows, struct_of(x=DOUBLE, n=BIGINT))
    actual = exact_quantiles(
        df, {"x": PROBABILITIES}, weight="n", within={"x": (-1.0, 20.0)}
    )["x"]
    expanded = [x for x, weight in rows for _ in range(weight) if -1 <= x <= 20]
    expected = np.quantile(expanded, PROBABILITIES)
    assert [quantile.value for quantile in actual.at.values()] == pytest.approx(
        expected
    )


def test_clipped_quantile_matches_quantile_of_clipped_column(spark):
    median = exact_quantiles(column(spark, [1.0, 100.0]), {"x": [0.5]})["x"].at[0.5]
    assert median.clipped(0, 7).value == 4


def test_exact_quantiles_reject_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(column(spark, [1.0]), {"x": [25]})


def test_grouped_quantiles_handle_skewed_groups(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    groups = {"hot": rng.normal(size=3000).round(2)}
    groups |= {f"g{size}": rng.normal(size=size) for size in range(1, 30)}
    rows = [(name, x) for name, numbers in groups.items() for x in numbers]
    rows += [(None, 1.0), ("hot", None), ("hot", math.nan), ("void", None)]
    df = create_small_dataframe(spark, rows, struct_of(g=TEXT, x=DOUBLE))
    distribution_df = value_distribution(df, ["g"], "x")
    actual = grouped_quantiles(
        distribution_df, ["g"], {"a": 0.25, "b": 0.66, "c": 1}
    ).collect()
    assert {row.g for row in actual} == set(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(np.quantile(groups[name], [0.25, 0.66, 1]))


def test_sketches_of_skewed_partitions_merge_in_two_levels_within_error_bound(spark):
    # Sorted values in highly skewed partitions are the worst case for merging sketches.
    ids_df = spark.range(0, 200_000, numPartitions=11).where(
        "id < 40000 OR id % 17 = 0"
    )
    df = ids_df.select(lit("all").alias("group"), sqrt("id").alias("value"))
    actual = approx_quantiles(df, PROBABILITIES)
    expected = df.toPandas()["value"]
    plan = executed_plan(actual).partition("Initial Plan")[0]
    assert "Coalesce" not in plan and plan.count("Exchange") == 2
    [(_, *summary, estimates)] = actual.collect()
    assert summary == [len(expected), expected.min(), expected.max()]
    assert_rank_within_tolerance(
        expected, dict(zip(PROBABILITIES, estimates, strict=True))
    )


def test_trimmed_table_filters_and_computes_quantiles_without_full_scan(spark):
    df = spark.range(600_000).select(randn(1).alias("a"), exp(randn(2)).alias("b"))
    trimmed_table = TrimmedQuantileTable(df, ["a", "b"])
    with rows_read(spark) as counts:
        trimmed_table.keep("a", -3.0, 2.5)
        median = trimmed_table.quantiles("b", [0.5])
    assert (
        median == exact_quantiles(df.where(trimmed_table.is_kept()), {"b": [0.5]})["b"]
    )
    assert sum(counts) < 150_000
