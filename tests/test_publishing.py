"""Tests for KPI publishing and fact table partitioning and clustering."""

from __future__ import annotations

import re
from datetime import date
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, when

from tests.support import (
    assert_same_rows,
    executed_plan,
    frame,
    line,
    rows_read,
    values,
)
from tillstar.reports.kpis import by_date_range, for_date_range
from tillstar.schema import FACT, STAGING, STAR_SCHEMAS, TABLE_SCHEMAS
from tillstar.session import setting, create_small_dataframe
from tillstar.warehouse import catalog, layout, publishing
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.loading import load_batch
from tillstar.warehouse.star import StarSchema


def test_published_kpis_replace_old_definitions_and_reflect_new_loads(spark, warehouse):
    publishing.publish_view(warehouse, publishing.CATEGORY_YEAR_VIEW, "SELECT 1 x")
    publishing.publish_table_function(
        warehouse, publishing.DATE_RANGE_FUNCTION, "", "SELECT 1 x"
    )
    publishing.publish_category_year_view(warehouse)
    publishing.publish_date_range_function(warehouse)
    lines = [
        line(1),
        line(2, order_date=date(2024, 1, 16)),
        line(3, order_date=date(2021, 5, 5)),
    ]
    load_batch(warehouse, frame(spark, STAGING, lines))
    view_df = warehouse.table(publishing.CATEGORY_YEAR_VIEW)
    assert_same_rows(
        values(view_df, "calendar_year", "total_sales"), [(2021, 10), (2024, 20)]
    )

    day = date(2024, 1, 15)
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        sql_kpis_df = publishing.call_date_range_function(warehouse, day, day)
        for kpis_df in (sql_kpis_df, for_date_range(warehouse.star(), day, day)):
            plan = executed_plan(kpis_df)
            assert_same_rows(kpis_df.collect(), [(day, day, 1, 1, 10, 2, 20, 10)])
            assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+ >= 2024", plan)
            assert "GreaterThanOrEqual(order_date_key,20240115)" in plan
    assert spark.catalog.currentDatabase() == "default"


def test_clustered_fact_preserves_rows_and_prunes_by_date(spark, odd_dir, tmp_path):
    star = StarSchema.from_folder(spark, odd_dir)
    fact_df = star.fact
    layout.write_clustered_fact(fact_df, str(tmp_path))
    clustered_df = layout.write_clustered_fact(fact_df, str(tmp_path))
    assert_same_rows(clustered_df.select(*fact_df.columns).collect(), fact_df.collect())

    # Corrupt an out-of-range partition so the read fails unless it is pruned.
    for file in tmp_path.glob("clustered_fact/order_month_key=202201/*.parquet"):
        file.write_bytes(b"not Parquet")
    actual = (
        star.with_fact(clustered_df)
        .ordered_between(date(2023, 3, 15), date(2024, 2, 29))
        .fact
    )
    expected = fact_df.filter(col("order_date_key").between(20230315, 20240229))
    assert_same_rows(actual.select(*fact_df.columns).collect(), expected.collect())


def test_writes_bloom_filters_for_high_cardinality_product_keys(spark, tmp_path):
    keys = dict.fromkeys(["sales_key", "customer_key", "product_key"], col("id"))
    fact_df = spark.range(5000).withColumns(keys | {"order_date_key": lit(20240101)})
    layout.write_clustered_fact(fact_df, str(tmp_path))
    bloom_filter_columns = duckdb.sql(
        f"""SELECT DISTINCT path_in_schema FROM parquet_metadata('{tmp_path}/*/*/*.parquet')
            WHERE bloom_filter_offset IS NOT NULL"""
    )
    assert bloom_filter_columns.fetchall() == [("product_key",)]


def test_fact_layout_raises_on_totals_mismatch(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        layout, "write_clustered_fact", lambda *_: frame(spark, FACT, [])
    )
    with pytest.raises(RuntimeError, match="differs from the original"):
        layout.lay_out_fact(StarSchema.from_folder(spark, odd_dir), str(tmp_path))


@pytest.mark.parametrize("buckets", [None, 3])
def test_reclustered_fact_prunes_by_month_and_reflects_new_loads(
    spark, tmp_path, buckets
):
    warehouse = Warehouse(spark, f"live_{buckets}").set_up(str(tmp_path), buckets)
    lines = [
        line(n, order_id=str(n), order_date=date(2024, 1 + n % 2, 15)) for n in range(6)
    ]
    load_batch(warehouse, frame(spark, STAGING, lines[:4]))
    publishing.publish_category_year_view(warehouse)
    original_rows = warehouse.stored(FACT).collect()
    for _ in range(2):
        layout.recluster_live_fact(warehouse)
        assert_same_rows(
            warehouse.stored(FACT).drop("order_month_key").collect(), original_rows
        )
    files_before_load = set(warehouse.stored(FACT).inputFiles())
    assert load_batch(warehouse, frame(spark, STAGING, lines)).facts_added == 2
    assert files_before_load < set(warehouse.stored(FACT).inputFiles())
    assert values(warehouse.table(publishing.CATEGORY_YEAR_VIEW), "total_orders") == [6]
    reopened = Warehouse(spark, f"live_again_{buckets}").set_up(str(tmp_path))

    # Corrupt an out-of-range partition so the read fails unless it is pruned.
    for file in tmp_path.glob("*/*/order_month_key=202402/*.parquet"):
        file.write_bytes(b"not Parquet")
    january = date(2024, 1, 1), date(2024, 1, 31)
    periods_df = create_small_dataframe(
        spark, [(1, *january)], TABLE_SCHEMAS["kpi_periods"]
    )
    for kpis_df in (
        publishing.call_date_range_function(warehouse, *january),
        for_date_range(reopened.star(), *january),
        by_date_range(warehouse.snapshot(), periods_df),
    ):
        assert values(kpis_df, "total_orders") == [3]


@pytest.mark.parametrize("is_published", [False, True])
def test_interrupted_recluster_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch, is_published
):
    def failing_publish(*args, publish=catalog.publish_version):
        if is_published:
            publish(*args)
        raise OSError("storage went away")

    load_batch(warehouse, frame(spark, STAGING, [line(1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(catalog, "publish_version", failing_publish)
        layout.recluster_live_fact(warehouse)
    assert values(warehouse.table(FACT), "sales_key") == [1]
    load_batch(warehouse, frame(spark, STAGING, [line(1), line(2)]))
    layout.recluster_live_fact(warehouse)
    assert sorted(values(warehouse.snapshot().fact, "sales_key")) == [1, 2]


def test_recluster_scans_fact_three_times_and_splits_skewed_date(spark, warehouse):
    num_rows, id_col = 20_000, col("id")
    columns = dict.fromkeys(STAR_SCHEMAS[FACT].names, lit(1)) | {
        "sales_key": id_col,
        "order_date_key": when(id_col % 2 == 0, 20240115).otherwise(
            20240101 + id_col % 31
        ),
    }
    warehouse.import_rows(FACT, spark.range(num_rows).withColumns(columns))
    with (
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
        rows_read(spark) as counts,
    ):
        layout.recluster_live_fact(warehouse)
    # One scan each for the original checksum, the rewrite and the new checksum.
    assert sum(counts) == 3 * num_rows
    by_file = (
        warehouse.table(FACT).withColumn("file", input_file_name()).groupBy("file")
    )
    file_stats_df = by_file.agg(
        F.min("order_date_key"), F.max("order_date_key"), count("*")
    )
    file_stats = sorted(row[1:] for row in file_stats_df.collect())
    assert max(row_count for *_, row_count in file_stats) < 0.15 * num_rows
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(file_stats))


@pytest.mark.parametrize(
    "keys", [[], [(1, 20240115), (1, 20240115), (None, 0), (2, None)]]
)
def test_recluster_handles_duplicate_keys_null_keys_and_empty_fact(
    spark, warehouse, keys
):
    fact_df = frame(
        spark, FACT, [{"sales_key": key, "order_date_key": day} for key, day in keys]
    )
    warehouse.import_rows(FACT, fact_df)
    layout.recluster_live_fact(warehouse)
    assert_same_rows(warehouse.table(FACT).collect(), fact_df.collect())


@pytest.mark.parametrize("is_loaded_meanwhile", [False, True])
def test_recluster_rejects_incomplete_rewrite(
    spark, warehouse, monkeypatch, is_loaded_meanwhile
):
    facts = [{"sales_key": key, "order_date_key": 20240115} for key in (1, 2)]
    initial_count = 1 if is_loaded_meanwhile else 2
    warehouse.import_rows(FACT, frame(spark, FACT, facts[:initial_count]))

    def cluster_with_missing_row(df, *args, original_cluster=layout._clustered):
        if is_loaded_meanwhile:
            warehouse.append(FACT, frame(spark, FACT, facts[initial_count:]))
        return original_cluster(df.filter("sales_key = 1"), *args)

    monkeypatch.setattr(layout, "_clustered", cluster_with_missing_row)
    with pytest.raises(RuntimeError, match="differs from the original"):
        layout.recluster_live_fact(warehouse)
    assert sorted(values(warehouse.refresh().table(FACT), "sales_key")) == [1, 2]


def test_published_view_uses_aqe_skew_join_on_product_key(
    spark, warehouse, without_broadcasts
):
    load_batch(warehouse, frame(spark, STAGING, [line(0)]))
    id_col = col("id")
    columns = dict.fromkeys(STAR_SCHEMAS[FACT].names, lit(1)) | {
        "order_id": id_col.cast("string"),
        "order_date_key": lit(20240115),
        "product_key": when(id_col % 2 == 0, 1).otherwise(id_col + 1),
    }
    warehouse.import_rows(FACT, spark.range(60_000).withColumns(columns))
    publishing.publish_category_year_view(warehouse)
    # Lower only the partition size thresholds; the skew join optimization is not forced.
    with (
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        view_df = warehouse.table(publishing.CATEGORY_YEAR_VIEW)
        assert re.search(r"Join\(skew=true\) \[product_key", executed_plan(view_df))
    assert values(view_df, "total_orders") == [30_001]
