"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import generate_edge_case_tables
from tests.stars import make_star
from tests.support import (
    arrow_table,
    assert_same_rows,
    feed_rows,
    frame,
    has_null,
    is_too_long,
    line,
    rows_read,
    values,
)
from tillstar.reports.kpis import by_category_and_year
from tillstar.reports.lines import order_lines
from tillstar.schema import FACT, LINE_COLUMNS, STAGING
from tillstar.streaming import alerts, ledger, quality, tables, totals, warehouse_load
from tillstar.streaming.feed import read_feed
from tillstar.streaming.tables import BatchTable, read_current_result
from tillstar.streaming.warehouse_load import start_warehouse_load
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.loading import load_batch
from tillstar.warehouse.quarantine import QUARANTINE

TABLES = generate_edge_case_tables(seed=3)
FEED = sorted(TABLES["order_feed"], key=lambda row: row["arrival_no"])


def first_record_by_key(rows, key="row_id") -> dict:
    return {row[key]: row for row in reversed(rows)}


VALID_ROWS = [row for row in FEED if not has_null(row) and not is_too_long(row)]
DEDUPLICATED_ROWS = list(first_record_by_key(VALID_ROWS).values())


class LandingDirectory:
    """A streaming source directory that receives feed files in sequence."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "inbox"
        self.output = str(folder / "output")
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            path = self.folder / f"{file_index}.parquet"
            pq.write_table(arrow_table("order_feed", reversed(rows)), path)
            os.utime(path, (1e9 + file_index, 1e9 + file_index))

    def drain(self, start_query):
        feed = read_feed(self.spark, str(self.folder), max_files_per_batch=1)
        start_query(feed, self.output).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path)


@pytest.fixture
def run_with_a_crash(inbox, monkeypatch):
    """Run a job in four micro-batches, failing after a write in the third and then restarting."""

    def run(
        start_query, target_class=BatchTable, method_name="write", when=lambda *_: True
    ):
        original_write = getattr(target_class, method_name)

        def write_and_crash(*args):
            result = original_write(*args)
            if when(*args):
                raise OSError("storage went away")
            return result

        inbox.deliver(FEED[:70], [])
        inbox.drain(start_query)
        inbox.deliver(FEED[70:140], FEED[140:])
        with monkeypatch.context() as patch:
            patch.setattr(target_class, method_name, write_and_crash)
            with pytest.raises(StreamingQueryException, match="went away"):
                inbox.drain(start_query)
        inbox.drain(start_query)
        return inbox.output

    return run


def test_monthly_sales(spark, run_with_a_crash):
    rows_by_month = defaultdict(list)
    for row in DEDUPLICATED_ROWS:
        rows_by_month[row["order_date"].replace(day=1)].append(row)
    expected = [
        (
            month,
            len(rows),
            sum(r["sales"] for r in rows),
            sum(r["profit"] for r in rows),
        )
        for month, rows in rows_by_month.items()
    ]
    output = run_with_a_crash(totals.start_monthly_sales)
    assert_same_rows(read_current_result(spark, output).collect(), expected)


def test_category_year_kpis(spark, run_with_a_crash, without_broadcasts):
    output = run_with_a_crash(
        totals.start_category_year_kpis,
        when=lambda table, *_: table.folder.endswith("result"),
    )
    actual = read_current_result(spark, output).drop(*totals.CARRIED_COLUMNS)
    expected = by_category_and_year(make_star(spark, DEDUPLICATED_ROWS))
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def test_discount_alerts(spark, run_with_a_crash):
    customers = partial(frame, spark, "dim_customer", TABLES["dim_customer"])
    segments = {row["customer_id"]: row["segment"] for row in TABLES["dim_customer"]}
    alert_rows = [
        row for row in FEED if row["row_id"] and (row["discount"] or 0) > Decimal("0.2")
    ]
    expected = [
        (
            *(
                row[name]
                for name in ("row_id", "arrival_no", "order_id", "customer_id")
            ),
            segments.get(row["customer_id"]),
            *(row[name] for name in ("discount", "sales", "profit")),
            None if row["profit"] is None else row["profit"] < 0,
        )
        for row in first_record_by_key(alert_rows).values()
    ]
    output = run_with_a_crash(
        lambda feed, out: alerts.start_discount_alerts(feed, customers, out)
    )
    assert_same_rows(alerts.read_alerts(spark, output).collect(), expected)


def test_feed_quality(spark, run_with_a_crash):
    rows_by_hour = defaultdict(list)
    for row in FEED:
        rows_by_hour[row["received_at"].replace(minute=0)].append(row)
    expected = [
        (
            hour,
            len(rows),
            sum(map(has_null, rows)),
            sum(map(is_too_long, rows)),
            min(row["order_date"] for row in rows if row["order_date"]),
        )
        for hour, rows in rows_by_hour.items()
    ]
    output = run_with_a_crash(quality.start_feed_quality)
    assert_same_rows(read_current_result(spark, output).collect(), expected)


def test_warehouse_load(warehouse, run_with_a_crash):
    assert warehouse.table(FACT).isEmpty()
    run_with_a_crash(
        lambda feed, output: start_warehouse_load(feed, warehouse, output),
        Warehouse,
        "append",
        when=lambda _, table, __: table == "dim_product",
    )
    customers = first_record_by_key(VALID_ROWS, "customer_id")
    expected = [
        [
            (
                customers[row["customer_id"]]
                if name in ("customer_name", "segment")
                else row
            )[name]
            for name in LINE_COLUMNS
        ]
        for row in DEDUPLICATED_ROWS
    ]
    assert_same_rows(order_lines(warehouse.star()).collect(), expected)
    quarantined = [row["arrival_no"] for row in FEED if row not in VALID_ROWS]
    assert sorted(values(warehouse.table(QUARANTINE), "arrival_no")) == quarantined


def test_batch_is_not_rescanned_for_each_join(
    spark, warehouse, inbox, without_broadcasts
):
    lines = [line(n, customer_id=f"C-{n % 3}") for n in range(1000)]
    inbox.deliver(
        feed_rows([*lines, line(0, sales=99), line(None), line(1000, customer_id=None)])
    )
    with rows_read(spark) as counts:
        inbox.drain(lambda feed, output: start_warehouse_load(feed, warehouse, output))
    # Six scans: the source file, its valid rows, and their keys to filter each of four dimensions.
    assert sum(counts) < 6.5 * len(lines)
    with rows_read(spark) as counts:
        loaded_rows = order_lines(warehouse.star()).collect()
    # Two scans: one to sample for skewed customer and product keys, and one for the join.
    assert sum(counts) < 2.5 * len(lines)
    assert_same_rows(
        loaded_rows, [[row[name] for name in LINE_COLUMNS] for row in lines]
    )
    assert warehouse.table(QUARANTINE).count() == 2


def test_long_running_load_rebuilds_ledger_on_external_write(
    spark, warehouse, inbox, monkeypatch
):
    ledgers = []
    start_with = ledger.KeyedAppendTable.start_with
    write = ledger.KeyedAppendTable.write

    def spy_start_with(self, keys):
        ledgers.append(self)
        return start_with(self, keys)

    def write_with_external_load(self, df, batch_id):
        write(self, df, batch_id)
        if batch_id == ledger.MERGE_FACTOR + 1:
            load_batch(warehouse, frame(spark, STAGING, [line(4, sales=1)]))

    monkeypatch.setattr(warehouse_load, "BATCHES_WITHOUT_LEDGER", 1)
    monkeypatch.setattr(ledger.KeyedAppendTable, "start_with", spy_start_with)
    monkeypatch.setattr(ledger.KeyedAppendTable, "write", write_with_external_load)
    inbox.deliver(
        *(feed_rows(map(line, range(1, max_id + 1))) for max_id in (1, 2, 3, 5))
    )
    inbox.drain(lambda feed, output: start_warehouse_load(feed, warehouse, output))
    facts = values(warehouse.table(FACT), "sales_key", "sales")
    assert sorted(facts) == [(1, 10), (2, 10), (3, 10), (4, 1), (5, 10)]
    assert len(ledgers) == 2


def test_result_is_up_to_date_after_each_batch(spark, inbox):
    with pytest.raises(FileNotFoundError):
        read_current_result(spark, inbox.output)
    rows = feed_rows([line(1, city=None), line(1), line(1, sales=99), line(2)])
    for row, expected in zip(rows, [[], [10], [10], [20]], strict=True):
        inbox.deliver([row])
        inbox.drain(totals.start_monthly_sales)
        assert (
            values(read_current_result(spark, inbox.output), "total_sales") == expected
        )


def test_bounded_number_of_compacted_runs_covers_all_prior_batches():
    for batch_id in (0, 1, 16, 17, 255, 256, 70_000):
        runs = ledger.runs_before(batch_id)
        assert [batch for run in reversed(runs) for batch in run] == list(
            range(batch_id)
        )
        assert len(runs) <= 30


def test_ledger_deduplicates_across_compactions_and_batch_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MERGE_FACTOR", 2)
    table = ledger.KeyedAppendTable(str(tmp_path), keys=["id"])
    for batch_id in (0, 1, 2, 3, 4, 4, 5):
        inserted_df = table.write(
            table.first_unseen(spark.range(batch_id + 1), batch_id), batch_id
        )
        assert values(inserted_df, "id") == [batch_id]
    assert sorted(values(table.read(spark), "id")) == list(range(6))


def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MERGE_FACTOR", 2)
    monkeypatch.setattr(ledger, "BLOCK_CHARACTERS", 3)
    table = ledger.KeyedAppendTable(str(tmp_path), keys=["id"])
    rows_read_per_batch = []
    for batch_id in range(12):
        new_df = spark.range(1000 * batch_id, 1000 * (batch_id + 1))
        deduplicated_df = table.first_unseen(new_df.union(spark.range(7, 8)), batch_id)
        with rows_read(spark) as counts:
            inserted_df = table.write(deduplicated_df, batch_id)
        assert inserted_df.count() == 1000
        rows_read_per_batch.append(sum(counts))
    # A batch reads at most its own rows, one uncompacted batch and the duplicate ID's block.
    assert max(rows_read_per_batch) <= 3001
    assert table.first_unseen(spark.range(0), 12).isEmpty()
    assert table.first_unseen(spark.range(-5, 0), 12).count() == 5


def test_retention_removes_only_old_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 2)
    for batch_ids in ([0], [1, 2, 3, 3, 4]):
        versions = tables.get_result_versions(str(tmp_path))
        for batch_id in batch_ids:
            versions.write(spark.range(batch_id), batch_id)
    assert sorted(path.name[-1] for path in (tmp_path / "result").iterdir()) == [
        "0",
        "3",
        "4",
    ]
    assert read_current_result(spark, str(tmp_path)).count() == 4
