"""Insert-only merging of a batch into a table that may be far larger than the batch."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillstar.operators.groups import first_per_key
from tillstar.operators.joins import KeyProfile, prefilter_by_keys

_ATTEMPT_ID_CONFIG_KEY = "mapreduce.job.application.attempt.id"


def filter_new_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``target``. Intended for mostly unique keys."""
    existing_keys = prefilter_by_keys(target.select(*keys), batch, keys, profile)
    return batch.join(existing_keys, list(keys), "left_anti").select(*batch.columns)


def deduplicate_new_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return the first ``batch`` row per key not in ``target``. Handles heavily duplicated keys."""
    existing_keys = prefilter_by_keys(target.select(*keys), batch, keys, profile)
    deduplicated = first_per_key(batch, keys, order_by)
    return deduplicated.join(existing_keys, list(keys), "left_anti").select(
        *batch.columns
    )


def append_rows(df: DataFrame, table: str) -> int:
    """Append to a catalog table, matching columns by name, and return the number of rows."""
    _isolate_pending_output(df.sparkSession)
    observation = Observation()
    columns = df.sparkSession.table(table).columns
    df.select(*columns).observe(observation, count("*").alias("rows")).write.insertInto(
        table
    )
    return observation.get["rows"]


def append_unseen(
    batch: DataFrame, table: str, keys: Sequence[str], order_by: Sequence[str] = ()
) -> int:
    """Append the rows whose key is not yet in ``table`` and return the number inserted.

    Existing rows are never updated, so replaying a batch is idempotent. Rows with a null in any
    key column are skipped. Duplicate keys keep only their first row, ordered by ``order_by`` or,
    by default, by the remaining columns.
    """
    batch.sparkSession.catalog.refreshTable(table)
    valid_df = batch.dropna(subset=list(keys))
    target = batch.sparkSession.table(table)
    return append_rows(
        deduplicate_new_rows(valid_df, target, keys, order_by or batch.columns), table
    )


def _isolate_pending_output(spark: SparkSession) -> None:
    """Use a session-specific staging directory for uncommitted output.

    A run that is killed mid-append leaves completed task files in the table's ``_temporary/0``. By
    default the next append would commit them along with its own files, duplicating their rows.
    """
    if spark.conf.get(_ATTEMPT_ID_CONFIG_KEY, None) is None:
        spark.conf.set(_ATTEMPT_ID_CONFIG_KEY, 1 + secrets.randbelow(2**30))
