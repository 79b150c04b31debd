"""Validate batches against the staging constraints and load valid ones into the staging table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, count, get, lit, when

from tillstar.operators.constraints import TableConstraints
from tillstar.schema import LINE_COLUMNS, STAGING_MAX_LENGTHS
from tillstar.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

STAGING_RULES = TableConstraints(
    not_null=LINE_COLUMNS,
    max_length=STAGING_MAX_LENGTHS,
    primary_key=["row_id"],
    unique={"customer_id": ["customer_name", "segment"]},
)

# Line-level rejection reasons, most severe first.
LINE_REJECTION_REASONS = ("malformed", "missing_value", "bad_value", "too_long")


class BatchCheck(NamedTuple):
    """Batch validation result: the line count and the rejection reason, if any."""

    lines_read: int = 0
    refusal: str | None = None


def line_rejection_reason() -> Column:
    """Return the rejection reason for a typed line, or null if the line is valid."""
    return when(STAGING_RULES.has_null(), "missing_value").when(
        STAGING_RULES.is_too_long(), "too_long"
    )


def check_deliveries(feed: DataFrame, line_reason: Column) -> dict[int, BatchCheck]:
    """Validate all non-empty batches in one scan and return the results by ``load_no``.

    A batch is rejected for its most severe ``line_reason``, or else for a duplicate ``row_id``.
    """
    reasons = lit(list(LINE_REJECTION_REASONS))
    row_id_stats = feed.groupBy("load_no", "row_id").agg(
        count("*").alias("copies"),
        F.min(array_position(reasons, line_reason)).alias("gravity"),
    )
    worst_reason = get(reasons, F.min("gravity").cast("int") - 1)
    checks = row_id_stats.groupBy("load_no").agg(
        F.sum("copies"),
        coalesce(worst_reason, when(F.max("copies") > 1, "repeated_row_id")),
    )
    return {load_no: BatchCheck(*check) for load_no, *check in checks.collect()}


def check_batch(lines: DataFrame) -> BatchCheck:
    """Validate typed lines as a single batch."""
    checks = check_deliveries(
        lines.withColumn("load_no", lit(1)), line_rejection_reason()
    )
    return checks.get(1, BatchCheck())


def refresh_staging(
    warehouse: Warehouse, lines: DataFrame, check: BatchCheck | None = None
) -> BatchCheck:
    """Overwrite the staging table with a batch; a rejected batch leaves it empty.

    Pass ``check`` if the batch has already been validated.
    """
    check = check or check_batch(lines)
    if check.refusal:
        log.warning("Refused a batch of %d lines: %s", check.lines_read, check.refusal)
        warehouse.replace_staging(lines.limit(0), 0)
    else:
        warehouse.replace_staging(lines, check.lines_read)
    return check
