"""Streaming load into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.storage import new_working_folder
from tillstar.streaming.feed import start_job
from tillstar.streaming.ledger import KeyedAppendTable
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.facts import get_loaded_row_ids
from tillstar.warehouse.quarantine import ACCEPTED, QUARANTINE, load_with_quarantine

# Sorting the fact table's row IDs into a ledger costs about as much as scanning them this many times.
BATCHES_WITHOUT_LEDGER = 3


class _WarehouseLoadRun:
    """Loader for one job run. Long runs look up row IDs in a ledger to avoid fact table scans.

    The ledger is only an optimization. It is rebuilt whenever the fact table's row count, read from
    the Parquet footers, shows that rows were added outside this run.
    """

    def __init__(self) -> None:
        self._batches = self._entry = 0
        self._ledger: KeyedAppendTable | None = None
        self._facts_known: int | None = None

    def load(self, warehouse: Warehouse, batch: DataFrame) -> None:
        self._batches += 1
        if self._batches <= BATCHES_WITHOUT_LEDGER:
            load_with_quarantine(warehouse, batch)
            return
        loaded_ids_df = get_loaded_row_ids(warehouse)
        fact_count = loaded_ids_df.count()
        if fact_count != self._facts_known:
            self._ledger = KeyedAppendTable(
                new_working_folder(warehouse.spark, "row-ids"), keys=["row_id"]
            )
            self._entry = self._ledger.start_with(loaded_ids_df)
        inserted_count = load_with_quarantine(warehouse, batch, self._find_new)
        self._ledger.write(warehouse.table(ACCEPTED).select("row_id"), self._entry)
        self._entry, self._facts_known = self._entry + 1, fact_count + inserted_count

    def _find_new(self, _: Warehouse, lines_df: DataFrame) -> DataFrame:
        return self._ledger.first_unseen(lines_df, self._entry, order_by=["arrival_no"])


def start_warehouse_load(
    feed: DataFrame, warehouse: Warehouse, output: str, interval: str | None = None
) -> StreamingQuery:
    """Load each micro-batch with row-level validation, quarantining invalid lines.

    The warehouse itself holds the job's state. Loads insert only missing rows, so replaying a batch
    after a restart causes no data loss or duplicates. ``output`` holds only the checkpoint.
    """
    load_run = _WarehouseLoadRun()

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        load_run.load(Warehouse(batch.sparkSession, warehouse.database), batch)
        # The stream writes through its own session, so refresh the caller's cached file listings.
        warehouse.refresh()
        warehouse.spark.catalog.refreshTable(warehouse.sql_name(QUARANTINE))

    return start_job(feed, output, process_batch, interval)
