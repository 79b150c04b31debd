from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, executed_plan, rows_read, values
from tillstar.operators import joins
from tillstar.operators.components import connected_components
from tillstar.operators.constraints import (
    TableConstraints,
    count_orphans,
    count_violations,
)
from tillstar.operators.cubes import count_distinct_cube
from tillstar.operators.groups import first_per_key, with_group_aggregates
from tillstar.operators.ordering import number_rows, with_running_totals
from tillstar.schema import BIGINT, TEXT, struct_of
from tillstar.session import create_small_dataframe
from tillstar.storage import materialize

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows: one third have key 7 and one sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(30_000).select("id", key.alias("key"))


def max_partition_fraction(df) -> float:
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.range(2500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    actual = joins.lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(actual.collect(), skewed.join(lookup_df, "key", how).collect())


def test_lookup_join_reduces_skew_from_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(5000).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            joins.lookup_join(skewed, lookup_df, ["key"], ["id"], "left")
        )
        < 0.2
    )


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="same types"):
        joins.lookup_join(
            skewed, spark.range(9).selectExpr("int(id) AS key"), ["key"], ["id"]
        )


def test_prefilter_pushes_down_key_range_without_shuffle(spark):
    stored = materialize(spark.range(100_000))
    matches = joins.prefilter_by_keys(stored, spark.range(500, 600, 10), ["id"])
    plan = executed_plan(matches)
    assert values(matches, "id") == list(range(500, 600, 10))
    assert (
        "GreaterThanOrEqual(id,500)" in plan and "Exchange hashpartitioning" not in plan
    )


def test_does_not_broadcast_above_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    stored = materialize(spark.range(100_000))
    batch = spark.range(500, 600, 10)
    matches = joins.prefilter_by_keys(stored, batch, ["id"])
    joined = matches.join(joins.broadcast_if_small(batch), "id")
    assert "Broadcast" not in executed_plan(joined)
    assert joined.count() == 10


def test_key_profile_scans_batch_once_for_all_joins(spark, skewed):
    batch = materialize(skewed)
    lookup_tables = {key: spark.range(100_000).toDF(key) for key in ("id", "key")}
    profile = joins.KeyProfile(batch, [["id"], ["key"]])
    joined = batch
    with rows_read(spark) as read_counts:
        for key, lookup_df in lookup_tables.items():
            matches = joins.prefilter_by_keys(lookup_df, batch, [key], profile)
            joined = joins.lookup_join(
                joined, matches, [key], ["id"], "left", keys_like=batch
            )
    assert sum(read_counts) == batch.count() == joined.count()
    assert max_partition_fraction(joined) < 0.2


@pytest.mark.parametrize("size", [0, 1, 6])
def test_prefilter_matches_edge_case_keys_with_or_without_profile(spark, size):
    rows = [(None, None), (1, ""), (1, ""), (2, None), (-3, "é"), (10, "a "), (9, "a")]
    schema = struct_of(number=BIGINT, text=TEXT)
    stored, batch = (
        materialize(create_small_dataframe(spark, data, schema))
        for data in (rows, rows[:size])
    )
    expected = [row for row in rows[:size] if None not in row]
    for profile in (
        None,
        joins.KeyProfile(batch, [schema.names]),
        joins.KeyProfile(batch, []),
    ):
        matches = joins.prefilter_by_keys(stored, batch, schema.names, profile)
        assert_same_rows(matches.collect(), expected)


def test_short_hot_key_does_not_bias_key_size_estimate(spark):
    batch = spark.range(10_000).selectExpr(
        "if(id < 100, rpad(id, 200, 'x'), 'a') AS key"
    )
    estimated_bytes, _ = joins.KeyProfile(batch, [["key"]]).extent(["key"])
    assert 100 * 200 < estimated_bytes < 100 * 250


def test_group_aggregates_match_window_results_without_skew(skewed):
    df = skewed.dropna()
    actual = with_group_aggregates(
        df, ["key"], ["id"], low=(F.min, "id"), n=(F.sum, lit(1))
    )
    window = Window.partitionBy("key")
    expected = df.select("*", F.min("id").over(window), count("*").over(window))
    assert_same_rows(actual.collect(), expected.collect())
    assert max_partition_fraction(actual) < 0.2


def test_first_per_key_preserves_whole_rows_including_nulls(spark):
    rows = [
        (1, 9, "late"),
        (1, 2, None),
        (None, 5, "a"),
        (None, 4, "b"),
        (2, 3, "only"),
    ]
    df = create_small_dataframe(
        spark, rows, struct_of(key=BIGINT, turn=BIGINT, text=TEXT)
    )
    expected = [(1, 2, None), (None, 4, "b"), (2, 3, "only")]
    assert_same_rows(first_per_key(df, ["key"], ["turn"]).collect(), expected)


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(40_000)
    numbered = number_rows(df, "n", ["id"], after=100).collect()
    assert sorted(row.n for row in numbered) == list(range(101, 40_101))
    assert set(number_rows(df.repartition(3), "n", ["id"], after=100).collect()) == set(
        numbered
    )


def test_row_numbers_are_stable_when_later_sort_keys_are_added(spark):
    df = spark.range(900).withColumn("label", col("id") % 3)
    all_rows = number_rows(df, "n", ["id"], order_by=["label"]).collect()
    prefix_rows = number_rows(
        df.filter("label < 2"), "n", ["id"], order_by=["label"]
    ).collect()
    assert set(prefix_rows) == {row for row in all_rows if row.n <= 600}


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(1000).withColumn("amount", col("id") % 7 - 3)
    actual = with_running_totals(df, desc("id"), ["amount"]).orderBy(desc("id"))
    expected = list(accumulate(n % 7 - 3 for n in reversed(range(1000))))
    assert values(actual, "running_amount") == expected
    assert set(values(actual, "overall_amount")) == {expected[-1]}


def test_count_distinct_cube_matches_builtin_cube(skewed):
    df = skewed.selectExpr("key", "id % 7 AS a", "string(id % 11) AS b")
    expected = df.cube("a", "b").agg(count_distinct("key"))
    assert_same_rows(
        count_distinct_cube(df, ["a", "b"], "key", "n").collect(), expected.collect()
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*pairwise(chain), *((999, n) for n in range(400, 900))]
    edges += [(1001, 1002), (1002, 1003), (1003, 1001), (1002, 1001), (2000, 2000)]
    actual = connected_components(
        create_small_dataframe(spark, edges, struct_of(a=BIGINT, b=BIGINT))
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 400) for n in (*range(401, 900), 999)
    ]
    assert_same_rows(actual.collect(), [*expected, (1002, 1001), (1003, 1001)])


def test_counts_constraint_violations_for_arbitrary_schema(spark):
    rows = [
        (1, "a", "😀😀"),
        (1, "a", "😀😀"),
        (1, "a", "abc"),
        (1, "b", None),
        (None, "b", ""),
    ]
    df = create_small_dataframe(
        spark, rows, struct_of(shop=BIGINT, till=TEXT, label=TEXT)
    )
    constraints = TableConstraints(
        ["shop", "till"], {"label": 2}, ["shop", "till"], {"till": ["label"]}
    )
    expected = [
        ("not_null", "shop", 1),
        ("not_null", "till", 0),
        ("max_length", "label", 1),
        ("primary_key", "shop, till", 2),
        ("unique", "till", 1),
    ]
    assert_same_rows(count_violations(df, constraints).collect(), expected)
    assert values(count_violations(df.limit(0), constraints), "violations") == [0] * 5


def test_null_foreign_key_is_not_counted_as_orphan(spark):
    df = create_small_dataframe(
        spark, [(1,), (8,), (8,), (9,), (None,)], struct_of(parent=BIGINT)
    )
    assert_same_rows(
        count_orphans(df, {"parent": spark.range(3)}).collect(), [("parent", 5, 3, 2)]
    )
