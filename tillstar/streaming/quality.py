"""Hourly data quality metrics for the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tillstar.session import setting
from tillstar.streaming.feed import start_job
from tillstar.streaming.tables import get_result_versions
from tillstar.warehouse.staging import STAGING_RULES

# Rows are pre-aggregated by hour before the shuffle, so a few state stores suffice at any volume.
STATE_PARTITIONS = 4


def hourly_quality(feed: DataFrame) -> DataFrame:
    """Return the row count, staging rule violations and oldest order date per hour received."""
    return feed.groupBy(window("received_at", "1 hour").start.alias("hour_start")).agg(
        count("*").alias("num_rows"),
        count_if(STAGING_RULES.has_null()).alias("rows_with_nulls"),
        count_if(STAGING_RULES.is_too_long()).alias("rows_too_long"),
        F.min("order_date").alias("oldest_order_date"),
    )


def start_feed_quality(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a job that updates :func:`hourly_quality`. State is one row per hour, never evicted."""
    hourly_df = hourly_quality(feed)
    write_version = get_result_versions(output).write
    with setting(
        feed.sparkSession, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
    ):
        return start_job(
            hourly_df, output, write_version, interval, output_mode="complete"
        )
