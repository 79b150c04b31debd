"""Row-level validation: quarantine lines that violate the staging constraints and load the rest."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructField, StructType

from tillstar.operators.joins import KeyProfile, lookup_join, prefilter_by_keys
from tillstar.operators.merge import append_unseen, deduplicate_new_rows
from tillstar.schema import FEED_SCHEMA, TEXT
from tillstar.session import run_concurrently
from tillstar.storage import cached
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import CUSTOMER, LOOKUP_DIMENSIONS, load_dimensions
from tillstar.warehouse.facts import append_facts, get_loaded_row_ids, profile_lines
from tillstar.warehouse.staging import line_rejection_reason

QUARANTINE = "quarantined_lines"
QUARANTINE_SCHEMA = StructType([*FEED_SCHEMA, StructField("reason", TEXT)])
ACCEPTED = "accepted_lines"

_ARRIVAL_KEY = ["arrival_no"]


def first_new_lines(
    warehouse: Warehouse, lines: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    """Return the earliest-arriving line for each ``row_id`` not yet in the fact table."""
    return deduplicate_new_rows(
        lines, get_loaded_row_ids(warehouse), ["row_id"], _ARRIVAL_KEY, profile
    )


def profile_feed(warehouse: Warehouse, feed: DataFrame) -> KeyProfile:
    """Build a key profile of ``feed`` to share between a load and its outcome report.

    The load computes the profile from its cached feed. Dimension keys are profiled for valid rows
    only, but every row gets an outcome, so all row IDs are profiled.
    """
    key_columns = [
        name for dimension in LOOKUP_DIMENSIONS for name in dimension.natural_key
    ]
    valid_keys = {name: when(col("reason").isNull(), col(name)) for name in key_columns}
    return profile_lines(
        warehouse, _with_rejection_reason(feed).withColumns(valid_keys)
    )


def load_with_quarantine(
    warehouse: Warehouse,
    feed: DataFrame,
    find_new_lines: Callable[[Warehouse, DataFrame], DataFrame] | None = None,
    profile: KeyProfile | None = None,
) -> int:
    """Load the valid rows of ``feed``, quarantine the rest, and return the number of facts added.

    If rows conflict on a ``row_id`` or a new customer, the earliest arrival is kept. The load is
    idempotent. New lines are selected by ``find_new_lines`` (default: :func:`first_new_lines`)
    and staged in the ``accepted_lines`` table, which each load overwrites. Pass a profile from
    :func:`profile_feed` if you need the row outcomes afterwards.
    """
    quarantine_table = warehouse.side_table(QUARANTINE, QUARANTINE_SCHEMA)
    accepted_table = warehouse.side_table(ACCEPTED, FEED_SCHEMA)
    with cached(_with_rejection_reason(feed)) as checked_df:
        invalid_df = checked_df.filter(col("reason").isNotNull())
        valid_df = checked_df.filter(col("reason").isNull()).select(*FEED_SCHEMA.names)
        profile = profile or profile_lines(warehouse, valid_df)
        # The scan also populates the cache; otherwise each concurrent job would read the feed.
        profile.scan()
        find_new_lines = find_new_lines or partial(first_new_lines, profile=profile)

        def quarantine_invalid_lines() -> None:
            if not invalid_df.isEmpty():
                append_unseen(invalid_df, quarantine_table, _ARRIVAL_KEY)

        def write_accepted_lines() -> None:
            find_new_lines(warehouse, valid_df).write.insertInto(
                accepted_table, overwrite=True
            )

        run_concurrently(
            warehouse.spark,
            write_accepted_lines,
            quarantine_invalid_lines,
            partial(
                load_dimensions,
                warehouse,
                valid_df,
                order_by=_ARRIVAL_KEY,
                profile=profile,
            ),
        )
    return append_facts(warehouse, warehouse.table(ACCEPTED), profile=profile)


def get_last_load_outcomes(
    warehouse: Warehouse, feed: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    """Return the outcome of each ``feed`` row in the last :func:`load_with_quarantine` run.

    Loaded rows include their customer's stored name and segment. Pass that load's ``profile`` to
    avoid profiling the feed and its accepted lines again.
    """
    accepted_df = warehouse.table(ACCEPTED).select(
        "row_id", "customer_id", col("arrival_no").alias("accepted_arrival")
    )
    feed_keys = profile.rows if profile else None
    customer_ids = (
        feed_keys if profile and CUSTOMER.natural_key in profile.key_sets else None
    )
    dim_customer = warehouse.table(CUSTOMER.table)
    customers = prefilter_by_keys(dim_customer, accepted_df, ["customer_id"], profile)
    is_loaded = col("arrival_no") == col("accepted_arrival")
    outcome = coalesce(
        "reason",
        when(col("accepted_arrival").isNull(), "already_loaded")
        .when(is_loaded, "loaded")
        .otherwise("repeated"),
    )
    enriched_df = lookup_join(
        accepted_df, customers, ["customer_id"], ["row_id"], keys_like=customer_ids
    )
    rows = feed.select(
        "arrival_no", "load_no", "row_id", line_rejection_reason().alias("reason")
    )
    return lookup_join(
        rows, enriched_df, ["row_id"], _ARRIVAL_KEY, "left", keys_like=feed_keys
    ).select(
        "arrival_no",
        "load_no",
        "row_id",
        outcome.alias("outcome"),
        *(when(is_loaded, col(name)).alias(name) for name in CUSTOMER.attributes),
    )


def _with_rejection_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", line_rejection_reason())
