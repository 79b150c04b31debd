"""Read the incoming feed as a stream and start streaming jobs on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.schema import FEED_SCHEMA


def read_feed(
    spark: SparkSession, input_path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``input_path``, oldest first.

    Files must land in ``arrival_no`` order; ordering within a batch does not matter.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_path)


def start_job(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes the backlog and stops.

    The checkpoint is stored under ``output`` to keep progress and results together. Spark may
    replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
