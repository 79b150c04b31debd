"""Load order lines into the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.functions.dates import date_key
from tillstar.operators.joins import (
    KeyProfile,
    is_broadcastable,
    lookup_join,
    prefilter_by_keys,
)
from tillstar.operators.merge import filter_new_rows
from tillstar.schema import FACT, LINE_MEASURES
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import LOOKUP_DIMENSIONS


def get_loaded_row_ids(warehouse: Warehouse) -> DataFrame:
    """Return the row IDs in the fact table. Any other row is new, regardless of its date or ID."""
    warehouse.recover_fact()
    return warehouse.table(FACT).select(col("sales_key").alias("row_id"))


def profile_lines(warehouse: Warehouse, lines: DataFrame) -> KeyProfile:
    """Profile row IDs and the natural keys of large dimensions, for reuse across a load's joins."""
    large_dim_keys = [
        d.natural_key
        for d in LOOKUP_DIMENSIONS
        if not is_broadcastable(warehouse.table(d.table))
    ]
    return KeyProfile(lines, [["row_id"], *large_dim_keys])


def load_facts(
    warehouse: Warehouse, lines: DataFrame, profile: KeyProfile | None = None
) -> int:
    """Append lines that are not yet loaded and return the inserted count. Row IDs must be unique.

    Lines with no matching customer, product, location or ship mode are skipped.
    """
    profile = profile or profile_lines(warehouse, lines)
    new_lines = filter_new_rows(
        lines, get_loaded_row_ids(warehouse), ["row_id"], profile
    )
    return append_facts(warehouse, new_lines, batch=lines, profile=profile)


def append_facts(
    warehouse: Warehouse,
    new_lines: DataFrame,
    batch: DataFrame | None = None,
    profile: KeyProfile | None = None,
) -> int:
    """Append lines like :func:`load_facts`, assuming none of them are already loaded.

    If ``new_lines`` is expensive to compute, pass the materialized ``batch`` that contains them
    to prefilter the dimensions with it instead.
    """
    batch = new_lines if batch is None else batch
    current_profile = profile_lines(warehouse, batch)
    # Members added by this load may have made a dimension too large to broadcast since profiling.
    if profile is None or profile.key_sets != current_profile.key_sets:
        profile = current_profile
    for dimension in LOOKUP_DIMENSIONS:
        join_keys = list(dimension.natural_key)
        dim_df = warehouse.table(dimension.table).select(dimension.key, *join_keys)
        lookup_df = prefilter_by_keys(dim_df, batch, join_keys, profile)
        new_lines = lookup_join(
            new_lines, lookup_df, join_keys, ["row_id"], keys_like=profile.rows
        )
    facts = new_lines.select(
        col("row_id").alias("sales_key"),
        "order_id",
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        *(dimension.key for dimension in LOOKUP_DIMENSIONS),
        *LINE_MEASURES,
    )
    return warehouse.append(FACT, facts)
