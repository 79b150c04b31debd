from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.stars import date_member
from tests.support import (
    assert_same_rows,
    executed_plan,
    feed_rows,
    frame,
    has_null,
    is_too_long,
    line,
    rows_read,
    values,
    write_data_folder,
)
from tillstar.operators import joins
from tillstar.operators.merge import append_unseen, filter_new_rows
from tillstar.reports.lines import order_lines
from tillstar.schema import FACT, FEED_SCHEMA, LINE_COLUMNS, STAGING, STAR_SCHEMAS
from tillstar.sources.tables import read_table
from tillstar.storage import materialize
from tillstar.warehouse import dimensions, quarantine, queries
from tillstar.warehouse.audits import build_growth_report, count_orphaned_facts
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.facts import get_loaded_row_ids
from tillstar.warehouse.loading import LoadResult, load_batch, load_feed, resume_load
from tillstar.warehouse.repair import repair_orphans
from tillstar.warehouse.sandbox import (
    drop_sandboxes,
    create_sandbox,
    create_sandbox_view,
)


def load(warehouse, *lines) -> LoadResult:
    return load_batch(warehouse, frame(warehouse.spark, STAGING, lines))


def collect_tables(warehouse) -> dict[str, list]:
    return {name: sorted(warehouse.stored(name).collect()) for name in STAR_SCHEMAS}


def assert_order_lines_equal(warehouse, lines) -> None:
    expected = [[row[name] for name in LINE_COLUMNS] for row in lines]
    assert_same_rows(order_lines(warehouse.star()).collect(), expected)


def read_table_rows(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct(rows, columns) -> set[tuple]:
    return {tuple(row[name] for name in columns) for row in rows}


def test_loads_are_append_only(warehouse):
    first_batch = [line(10), line(11, product_name="Tulip ", ship_mode="post")]
    assert load(warehouse, *first_batch) == LoadResult("loaded", 2, 1, 2, 1, 2, 2, 2)
    before = collect_tables(warehouse)
    cutoff_time = datetime.now()
    updated = line(10, sales=99, city="Beta")
    late_arrival = line(1, order_date=date(1999, 12, 31), segment="Household")
    assert load(warehouse, updated, late_arrival) == LoadResult(
        "loaded", 2, 0, 0, 1, 0, 1, 1
    )
    assert_order_lines_equal(
        warehouse, [*first_batch, late_arrival | {"segment": "Trade"}]
    )
    assert values(warehouse.additions(since=cutoff_time).fact, "sales_key") == [1]
    after = collect_tables(warehouse)
    assert all(set(before[name]) <= set(after[name]) for name in STAR_SCHEMAS)
    assert load(warehouse, updated, late_arrival) == LoadResult("loaded", 2)
    assert load(warehouse) == LoadResult("loaded", 0)
    assert collect_tables(warehouse) == after


def test_rejected_batch_leaves_star_schema_unchanged(warehouse, caplog):
    load(warehouse, line(1))
    before = collect_tables(warehouse)
    conflicting = [
        line(2, customer_id="new"),
        line(3, customer_id="new", segment="trade"),
    ]
    for status, lines, staged_count in [
        ("customer_conflict", conflicting, 2),
        ("repeated_row_id", [*conflicting, conflicting[0]], 0),
        ("too_long", [line(2, region="x" * 21), line(2)], 0),
        ("missing_value", [line(2, region="x" * 21), line(3, profit=None)], 0),
    ]:
        assert load(warehouse, *lines) == LoadResult(status, len(lines))
        assert warehouse.table(STAGING).count() == staged_count
    assert collect_tables(warehouse) == before
    assert (
        "'new'} is described in two ways" in caplog.text and "too_long" in caplog.text
    )


def test_surrogate_key_of_purged_member_is_not_reused(spark, warehouse):
    orphan = {"sales_key": 1, "order_date_key": 20240115, "customer_key": 41}
    warehouse.import_rows(FACT, frame(spark, FACT, [orphan]))
    load(warehouse, line(2))
    assert values(warehouse.table("dim_customer"), "customer_key") == [42]
    assert values(warehouse.table("dim_product"), "product_key") == [1]


@pytest.mark.parametrize("torn_table", ["dim_customer", FACT])
def test_resume_load_recovers_from_partial_write(warehouse, torn_table):
    class FailingWarehouse(Warehouse):
        def append(self, name, rows):
            if name != torn_table:
                return super().append(name, rows)
            super().append(
                name, materialize(rows).filter(col(rows.columns[0]) % 3 == 0)
            )
            raise OSError("storage went away")

    lines = [
        line(n, customer_id=f"C-{n}", order_date=date(2020 + n % 3, 1, 1))
        for n in range(20)
    ]
    baseline = warehouse.snapshot()
    with pytest.raises(OSError, match="went away"):
        load(FailingWarehouse(warehouse.spark, warehouse.database), *lines)
    partial = collect_tables(warehouse)
    assert 0 < len(partial[torn_table]) < 20
    assert set(values(count_orphaned_facts(warehouse.star()), "orphan_rows")) == {0}
    assert resume_load(warehouse).facts_added == 20 - len(partial[FACT])
    assert load(warehouse, *lines) == LoadResult("loaded", 20)
    assert_order_lines_equal(warehouse, lines)
    assert all(
        set(partial[name]) <= set(rows)
        for name, rows in collect_tables(warehouse).items()
    )
    growth = {
        name: counts
        for name, *counts in build_growth_report(baseline, warehouse.star()).collect()
    }
    assert growth[torn_table] == [0, 20, 20]


def test_resume_load_rejects_incomplete_staging_table(spark, warehouse):
    conflicting = [
        line(2, customer_id="new"),
        line(3, customer_id="new", segment="trade"),
    ]
    assert load(warehouse, *conflicting).status == "customer_conflict"
    # Simulate a missing staging file, then a partial write.
    Path(max(warehouse.stored(STAGING).inputFiles()).removeprefix("file:")).unlink()
    assert resume_load(warehouse).status == "incomplete_staging"
    frame(spark, STAGING, conflicting[:1]).write.insertInto(
        warehouse.sql_name(STAGING), True
    )
    assert resume_load(warehouse) == LoadResult("incomplete_staging", 1)
    assert warehouse.table("dim_customer").isEmpty()


def test_fact_table_is_not_rescanned_for_each_batch(spark, warehouse):
    fact_count = 50_000
    defaults = dict.fromkeys(STAR_SCHEMAS[FACT].names, lit(1))
    warehouse.import_rows(
        FACT, spark.range(fact_count).withColumns(defaults | {"sales_key": col("id")})
    )
    batches = [
        [line(n), line(fact_count + n), line(fact_count + n + 1)] for n in range(4)
    ]
    with rows_read(spark) as read_counts:
        load_log = load_feed(warehouse, frame(spark, "order_feed", feed_rows(*batches)))
    assert values(load_log, "facts_added") == [2, 1, 1, 1]
    # Allow one scan for the row IDs and one for the maximum referenced dimension keys.
    assert fact_count <= sum(read_counts) < 2.1 * fact_count


def test_append_unseen_deduplicates_keys_without_sort_order(spark, warehouse):
    batch = frame(
        spark, STAGING, [line(1, city="B"), line(1, city="A"), line(1, city="A")]
    )
    table = warehouse.side_table("history", batch.schema)
    assert append_unseen(batch, table, ["row_id"]) == 1
    assert values(spark.table(table), "city") == ["A"]


def test_repair_orphans_adds_unique_placeholders_and_is_idempotent(spark, warehouse):
    load(warehouse, line(1, customer_id="(unknown) #7"))
    orphan = dict.fromkeys(
        ["sales_key", *(d.key for d in dimensions.LOOKUP_DIMENSIONS)], 7
    )
    orphan |= {"order_date_key": 19000101, "ship_date_key": 20240118}
    warehouse.import_rows(FACT, frame(spark, FACT, [orphan]))
    assert set(repair_orphans(warehouse).values()) == {1}
    assert set(repair_orphans(warehouse).values()) == {0}
    customers = values(
        warehouse.table("dim_customer"), "customer_key", "customer_id", "segment"
    )
    assert sorted(customers) == [
        (1, "(unknown) #7", "Trade"),
        (7, "(unknown) ##7", "(unknown)"),
    ]
    assert min(warehouse.table("dim_date").collect()).asDict() == date_member(
        date(1900, 1, 1)
    )


def test_leftover_files_from_killed_run_do_not_cause_duplicates(spark, tmp_path):
    warehouse = Warehouse(spark, "killed_run").set_up(str(tmp_path))
    load(warehouse, line(1))
    partition_dir = tmp_path / FACT / "order_year=2024"
    # Simulate task output from an uncommitted job and a partition missing from the catalog.
    uncommitted_dir = (
        Path("_temporary/0/task_202401010000_0001_m_000000") / partition_dir.name
    )
    shutil.copytree(partition_dir, partition_dir.parent / uncommitted_dir)
    for file in (partition_dir.parent / uncommitted_dir).glob("part-*"):
        file.rename(file.with_name(f"stale-{file.name}"))
    spark.sql(
        f"ALTER TABLE {warehouse.sql_name(FACT)} DROP PARTITION (order_year = 2024)"
    )
    assert load(warehouse, line(1), line(2)).facts_added == 1
    assert_order_lines_equal(warehouse, [line(1), line(2)])


def test_new_catalog_registers_existing_warehouse_files(spark, tmp_path):
    location = str(tmp_path / "it's here")
    load(Warehouse(spark, "first_run").set_up(location), line(1))
    assert_order_lines_equal(
        Warehouse(spark, "second_run").set_up(location).set_up(), [line(1)]
    )
    assert order_lines(Warehouse(spark, "second_run").snapshot()).count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["it's here"]


def test_join_does_not_shuffle_bucketed_fact_table(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lines = [line(n, order_date=date(2020 + n % 3, 1, 1)) for n in range(40)]
    load(
        Warehouse(spark, "bucketed").set_up(str(tmp_path), fact_buckets=3), *lines[::2]
    )
    reopened = Warehouse(spark, "bucketed_reopened").set_up(
        str(tmp_path), fact_buckets=5
    )
    new_df = filter_new_rows(
        frame(spark, STAGING, lines), get_loaded_row_ids(reopened), ["row_id"]
    )
    final_plan = executed_plan(new_df).partition("Initial Plan")[0]
    assert final_plan.count("Exchange") == 1 and "Bucketed: true" in final_plan
    assert load(reopened, *lines).facts_added == 20
    assert_order_lines_equal(reopened, lines)
    assert reopened.snapshot().fact.count() == 40


def test_supports_sequential_loads_from_different_sessions(spark, warehouse):
    lines = [line(n, customer_id=f"C-{n}") for n in range(2)]
    assert warehouse.table("dim_customer").isEmpty()
    load(Warehouse(spark.newSession(), warehouse.database), lines[0])
    assert load(warehouse, *lines) == LoadResult(
        "loaded", 2, customers_added=1, facts_added=1
    )
    assert_order_lines_equal(warehouse, lines)


def test_drop_sandboxes_preserves_source_data(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, staging_lines=[line(1)])
    sandbox = create_sandbox_view(spark, data_dir, [STAGING])
    assert sandbox.table(STAGING).count() == 1
    drop_sandboxes()
    assert not spark.catalog.databaseExists(sandbox.database)
    assert read_table(spark, data_dir, STAGING).count() == 1


def test_load_leaves_no_cached_data_and_replay_adds_no_files(spark, warehouse):
    load(warehouse, line(1))
    files = {name: set(warehouse.stored(name).inputFiles()) for name in STAR_SCHEMAS}
    load(warehouse, line(1))
    assert {
        name: set(warehouse.stored(name).inputFiles()) for name in STAR_SCHEMAS
    } == files
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_load_with_quarantine_is_idempotent(spark, warehouse):
    lines = [
        line(1, city=None),
        line(1, segment="First"),
        line(1),
        line(2, state="x" * 51),
    ]
    rows = feed_rows(lines)
    feed = frame(spark, "order_feed", rows)
    assert quarantine.load_with_quarantine(warehouse, feed) == 1
    before = collect_tables(warehouse)
    assert quarantine.load_with_quarantine(warehouse, feed) == 0
    assert collect_tables(warehouse) == before
    assert_order_lines_equal(warehouse, [line(1, segment="First")])
    expected = [(*rows[0].values(), "missing_value"), (*rows[3].values(), "too_long")]
    assert_same_rows(warehouse.table(quarantine.QUARANTINE).collect(), expected)


def test_outcome_report_reuses_load_statistics(spark, tmp_path, without_broadcasts):
    valid_lines = [line(n) for n in range(1200)]
    invalid_lines = [
        line(None),
        line(0, segment="Other"),
        line(1, customer_id="x" * 21),
    ]
    rows = feed_rows(valid_lines, invalid_lines * 600)
    data_dir = write_data_folder(tmp_path, order_feed=rows)
    with rows_read(spark) as read_counts:
        outcomes = queries.warehouse_load_with_quarantine(spark, data_dir)
    # Only the load has scanned data: the feed, accepted lines, and their keys for four dimensions.
    assert sum(read_counts) < len(rows) + 5.5 * len(valid_lines)
    actual = outcomes.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.outcome, row.segment) for row in actual) == {
        ("loaded", "Trade"): 1200,
        ("missing_value", None): 600,
        ("repeated", None): 600,
        ("too_long", None): 600,
    }
    assert max(Counter(row.task for row in actual).values()) < 600


@pytest.mark.parametrize("lines", [[], [line(None), line(1, customer_id=None)]])
def test_reports_outcomes_for_feed_without_valid_rows(
    spark, tmp_path, without_broadcasts, lines
):
    data_dir = write_data_folder(tmp_path, order_feed=feed_rows(lines))
    outcomes = queries.warehouse_load_with_quarantine(spark, data_dir)
    assert values(outcomes, "outcome") == ["missing_value"] * len(lines)


def test_incremental_appends_match_bulk_append(spark, odd_dir):
    feed = read_table(spark, odd_dir, "order_feed")
    sandbox = create_sandbox(spark)
    incremental, bulk = (
        sandbox.side_table(name, FEED_SCHEMA) for name in ("stepwise", "at_once")
    )
    keys = ["order_id", "product_id"]
    for load_no in range(1, 7):
        append_unseen(
            feed.filter(feed.load_no == load_no), incremental, keys, ["arrival_no"]
        )
    added_count = append_unseen(feed, bulk, keys, ["load_no", "arrival_no"])
    assert append_unseen(feed, incremental, keys, ["arrival_no"]) == 0
    assert spark.table(incremental).count() == added_count
    assert_same_rows(spark.table(incremental).collect(), spark.table(bulk).collect())


@pytest.mark.parametrize(
    "dimension", dimensions.LOOKUP_DIMENSIONS, ids=lambda d: d.table
)
def test_new_dimension_members_get_sequential_surrogate_keys(
    spark, data_dir, dimension
):
    existing = read_table_rows(data_dir, dimension.table)
    staged_keys = distinct(read_table_rows(data_dir, STAGING), dimension.natural_key)
    new_keys = staged_keys - distinct(existing, dimension.natural_key)
    after = getattr(queries, f"load_{dimension.table}")(spark, data_dir).collect()
    added = [row for row in after if row.is_new]
    facts = read_table_rows(data_dir, FACT) if dimension is dimensions.CUSTOMER else []
    first_key = max(row[dimension.key] for row in existing + facts) + 1
    assert_same_rows(
        [row[:-1] for row in after if not row.is_new],
        [row.values() for row in existing],
    )
    assert new_keys and distinct(added, dimension.natural_key) == new_keys
    assert sorted(row[0] for row in added) == list(
        range(first_key, first_key + len(new_keys))
    )


def test_conflicting_new_customer_attributes_block_dimension_load(spark, tmp_path):
    lines = [line(1), line(2, customer_name="Other"), line(3, customer_id="C-2")]
    data_dir = write_data_folder(tmp_path, staging_lines=lines)
    assert queries.load_dim_customer(spark, data_dir).isEmpty()


def test_backfilled_surrogate_keys_are_ordered_by_first_load(spark, odd_dir):
    first_load = {}
    for row in sorted(
        read_table_rows(odd_dir, "order_feed"), key=lambda row: row["load_no"]
    ):
        natural_key = tuple(row[name] for name in dimensions.PRODUCT.natural_key)
        if None not in natural_key:
            first_load.setdefault(natural_key, row["load_no"])
    actual = sorted(queries.assign_surrogate_keys(spark, odd_dir).collect())
    assert {row[1:-1]: row.first_load_no for row in actual} == first_load
    assert [row.product_key for row in actual] == list(range(1, len(first_load) + 1))
    assert [row.first_load_no for row in actual] == sorted(first_load.values())


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_batch_load_log_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored = [
        distinct(read_table_rows(data_dir, d.table), d.natural_key)
        for d in dimensions.DIMENSIONS
    ]
    stored.append(distinct(read_table_rows(data_dir, FACT), ["sales_key"]))
    batches, expected = defaultdict(list), []
    for row in read_table_rows(data_dir, "order_feed"):
        batches[row["load_no"]].append(row)
    for load_no, rows in sorted(batches.items()):
        incoming = [distinct(rows, d.natural_key) for d in dimensions.LOOKUP_DIMENSIONS]
        incoming += [distinct(rows, ["order_date"]) | distinct(rows, ["ship_date"])]
        incoming += [distinct(rows, ["row_id"])]
        new_customer_rows = [
            row for row in rows if (row["customer_id"],) not in stored[0]
        ]
        customer_variants = distinct(
            new_customer_rows, ["customer_id", "customer_name", "segment"]
        )
        status_checks = {
            "missing_value": any(map(has_null, rows)),
            "too_long": any(map(is_too_long, rows)),
            "repeated_row_id": len(incoming[-1]) < len(rows),
            "customer_conflict": len(customer_variants) > len(incoming[0] - stored[0]),
            "loaded": True,
        }
        status = next(name for name, applies in status_checks.items() if applies)
        added = [
            new - old if status == "loaded" else set()
            for new, old in zip(incoming, stored)
        ]
        stored = [old | new for old, new in zip(stored, added)]
        expected.append((load_no, status, len(rows), *map(len, added)))
    assert len({entry[1] for entry in expected}) == 5
    assert_same_rows(
        queries.warehouse_load_batches(spark, data_dir).collect(), expected
    )
