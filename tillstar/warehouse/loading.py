"""All-or-nothing loads that validate a whole batch before writing to the star schema.

There is no transaction across the six tables. Instead, each step is idempotent and dimensions are
written before facts. An interrupted load therefore leaves the star schema consistent and can be
completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, collect_list, explode, lit

from tillstar.operators.joins import KeyProfile
from tillstar.operators.merge import append_rows, filter_new_rows
from tillstar.schema import BIGINT, INT, STAGING, TEXT, struct_of
from tillstar.session import create_small_dataframe
from tillstar.storage import materialize
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import (
    LOOKUP_DIMENSIONS,
    MemberConflictError,
    get_max_surrogate_keys,
    load_dimensions,
)
from tillstar.warehouse.facts import (
    append_facts,
    load_facts,
    get_loaded_row_ids,
    profile_lines,
)
from tillstar.warehouse.staging import (
    BatchCheck,
    check_deliveries,
    line_rejection_reason,
    refresh_staging,
)

log = logging.getLogger(__name__)

LOADED = "loaded"
FEED_LOG = "feed_load_log"


class LoadResult(NamedTuple):
    """Load metrics. ``status`` is ``'loaded'`` or a rejection reason, with no rows added."""

    status: str
    lines_read: int
    customers_added: int = 0
    products_added: int = 0
    locations_added: int = 0
    ship_modes_added: int = 0
    dates_added: int = 0
    facts_added: int = 0


LOAD_LOG_SCHEMA = struct_of(
    load_no=INT, status=TEXT, **dict.fromkeys(LoadResult._fields[1:], BIGINT)
)


def load_batch(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Stage a batch of typed order lines and load its new dimension members and facts."""
    return _load_staged(warehouse, refresh_staging(warehouse, lines))


def resume_load(warehouse: Warehouse) -> LoadResult:
    """Resume a load that was interrupted after staging, using only the warehouse tables.

    If staging did not complete, nothing is loaded and the status is ``incomplete_staging``.
    """
    warehouse.spark.catalog.refreshTable(warehouse.sql_name(STAGING))
    row_count = warehouse.table(STAGING).count()
    rejection_reason = (
        None if row_count == warehouse.staged_count() else "incomplete_staging"
    )
    return _load_staged(warehouse, BatchCheck(row_count, rejection_reason))


def load_deliveries(
    warehouse: Warehouse, feed: DataFrame, checks: Mapping[int, BatchCheck]
) -> Iterator[tuple[int, LoadResult]]:
    """Load the validated deliveries in ``feed`` in ``load_no`` order, yielding each result.

    A rejected delivery does not block later ones. The fact table is read only before the first
    delivery, and subsequent inserts are tracked incrementally. Each delivery is read by filtering
    on ``load_no``, so large feeds should be partitioned or sorted by that column.
    """
    valid_loads = [load_no for load_no, check in checks.items() if not check.refusal]
    candidate_ids = _find_new_row_ids_by_delivery(
        warehouse, feed.filter(col("load_no").isin(valid_loads))
    )
    max_keys = get_max_surrogate_keys(warehouse.refresh().star())
    completed_loads = []

    def load_delivery_facts(load_no: int, batch: DataFrame, profile: KeyProfile) -> int:
        is_loaded = arrays_overlap(
            "offered_in", lit(completed_loads).cast("array<int>")
        )
        new_ids = candidate_ids.filter((col("load_no") == load_no) & ~is_loaded)
        return append_facts(
            warehouse, batch.join(new_ids, "row_id", "left_semi"), batch, profile
        )

    for load_no in sorted(checks):
        check = refresh_staging(
            warehouse, feed.filter(feed["load_no"] == load_no), checks[load_no]
        )
        result = _load_staged(
            warehouse, check, partial(load_delivery_facts, load_no), max_keys
        )
        if result.status == LOADED:
            completed_loads.append(load_no)
            for dimension, inserted_count in zip(
                LOOKUP_DIMENSIONS, result[2:], strict=False
            ):
                max_keys[dimension.key] += inserted_count
        yield load_no, result


def load_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Validate and load all deliveries in a feed, and return a log with one row per delivery.

    Each row is also appended to ``feed_load_log`` as soon as its delivery is loaded or rejected.
    """
    log_table = warehouse.side_table(FEED_LOG, LOAD_LOG_SCHEMA)
    entries = []
    for load_no, result in load_deliveries(
        warehouse, feed, check_deliveries(feed, line_rejection_reason())
    ):
        entries.append((load_no, *result))
        append_rows(
            create_small_dataframe(warehouse.spark, entries[-1:], LOAD_LOG_SCHEMA),
            log_table,
        )
    return create_small_dataframe(warehouse.spark, entries, LOAD_LOG_SCHEMA)


def _find_new_row_ids_by_delivery(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the new row IDs per ``load_no``, each with the list of deliveries that contain it."""
    new_ids = filter_new_rows(
        feed.select("row_id", "load_no"), get_loaded_row_ids(warehouse), ["row_id"]
    )
    loads_by_id = new_ids.groupBy("row_id").agg(
        collect_list("load_no").alias("offered_in")
    )
    return materialize(
        loads_by_id.withColumn("load_no", explode("offered_in")), ["load_no"]
    )


def _load_staged(
    warehouse: Warehouse,
    check: BatchCheck,
    fact_loader: Callable[[DataFrame, KeyProfile], int] | None = None,
    max_keys: Mapping[str, int] | None = None,
) -> LoadResult:
    """Load dimensions from all staged lines, even previously loaded ones, then load new facts."""
    if check.refusal:
        return LoadResult(check.refusal, check.lines_read)
    batch = warehouse.table(STAGING)
    profile = profile_lines(warehouse, batch)
    try:
        members_added = load_dimensions(
            warehouse, batch, keys_in_use=max_keys, profile=profile
        )
    except MemberConflictError as exc:
        log.warning("Rejected a batch of %d lines: %s", check.lines_read, exc)
        return LoadResult("customer_conflict", check.lines_read)
    fact_loader = fact_loader or partial(load_facts, warehouse)
    return LoadResult(
        LOADED, check.lines_read, *members_added, fact_loader(batch, profile)
    )
