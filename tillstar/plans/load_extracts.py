"""Load a folder of CSV extracts into the warehouse and publish KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from tillstar.operators.merge import append_rows, append_unseen
from tillstar.schema import BIGINT
from tillstar.session import create_small_dataframe
from tillstar.sources.extracts import REJECT_COLUMNS, load_no_from_path, read_records
from tillstar.sources.listing import list_files
from tillstar.warehouse import publishing
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.loading import LOAD_LOG_SCHEMA, load_deliveries
from tillstar.warehouse.staging import BatchCheck, check_deliveries

LOAD_LOG = "extract_load_log"
REJECTS = "extract_rejects"

# A fingerprint identifies one version of a delivery's files.
_LOG_SCHEMA = StructType([*LOAD_LOG_SCHEMA, StructField("fingerprint", BIGINT)])
_VERSION_COLUMNS = ["load_no", "fingerprint"]


def load_extract_folder(
    warehouse: Warehouse,
    folder: str,
    location: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Incrementally load the extracts in ``folder`` into a warehouse and return its load log.

    Each ``load_no=<n>`` subfolder is one delivery. If there are none, the whole folder is one
    delivery. Mixing these subfolders with files outside them raises ``ValueError`` before any load.
    Deliveries are processed in order and accepted or rejected as a whole. The log records the
    reason, and invalid records go to ``extract_rejects``. A missing database is created at
    ``location``.

    A delivery is logged once processing completes and is skipped until its files change, so the
    job is safe to rerun after an interruption, a new delivery or a corrected one. ``is_current``
    marks the log entries that match the current version of the files.
    """
    spark = warehouse.spark
    log_table = warehouse.set_up(location).side_table(LOAD_LOG, _LOG_SCHEMA)
    deliveries = _fingerprint_deliveries(spark, folder)
    if pending := dict(
        deliveries.join(
            warehouse.table(LOAD_LOG), _VERSION_COLUMNS, "left_anti"
        ).collect()
    ):
        records = read_records(spark, folder, load_nos=pending, multiline=multiline)
        _append_rejects(warehouse, records)
        checks = dict.fromkeys(pending, BatchCheck()) | check_deliveries(
            records, col("reason")
        )
        for load_no, result in load_deliveries(warehouse, records, checks):
            entry = (load_no, *result, pending[load_no])
            append_rows(create_small_dataframe(spark, [entry], _LOG_SCHEMA), log_table)
    publishing.publish_category_year_view(warehouse)
    publishing.publish_date_range_function(warehouse)
    current = deliveries.withColumn("is_current", lit(True))
    log = (
        warehouse.table(LOAD_LOG)
        .join(current, _VERSION_COLUMNS, "left")
        .fillna({"is_current": False})
    )
    return log.drop("fingerprint").orderBy("load_no")


def _fingerprint_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each delivery's fingerprint from file metadata, without reading file contents."""
    fingerprint = bit_xor(xxhash64("file_path", "size", "modified_ns"))
    grouped = list_files(spark, folder).groupBy(load_no_from_path())
    deliveries = grouped.agg(fingerprint, F.min("file_path")).collect()
    for load_no, _, sample_path in deliveries:
        if load_no is None and len(deliveries) > 1:
            raise ValueError(
                f"{sample_path} is in no folder load_no=<n>, but other files are."
            )
    versions = [
        (1 if load_no is None else load_no, digest) for load_no, digest, _ in deliveries
    ]
    return create_small_dataframe(
        spark, versions, StructType([_LOG_SCHEMA[name] for name in _VERSION_COLUMNS])
    )


def _append_rejects(warehouse: Warehouse, records: DataFrame) -> None:
    rejects = records.dropna(subset="reason").select("load_no", *REJECT_COLUMNS)
    dedup_keys = ["load_no", "file_name", "line_no", "line_text"]
    append_unseen(rejects, warehouse.side_table(REJECTS, rejects.schema), dedup_keys)
