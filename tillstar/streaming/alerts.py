"""Alerts for discounts that need a manager's approval."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.joins import lookup_join, prefilter_by_keys
from tillstar.reports.discounting import APPROVAL_LIMIT
from tillstar.storage import cached
from tillstar.streaming.feed import start_job
from tillstar.streaming.ledger import KeyedAppendTable

_ID_COLUMNS = ("row_id", "arrival_no", "order_id", "customer_id")
_MEASURE_COLUMNS = ("discount", "sales", "profit")


def start_discount_alerts(
    feed: DataFrame,
    read_customers: Callable[[], DataFrame],
    output: str,
    limit: Decimal = APPROVAL_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Write one alert per row ID, the first time it arrives with a discount above ``limit``.

    Alerts are raised even if the line fails other validation or its customer is unknown. Customers
    are reloaded for each batch, so an alert shows the segment stored at processing time.
    """
    alert_table = _alert_table(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments_df = read_customers().select(
            "customer_id", col("segment").alias("stored_segment")
        )
        over_limit_df = batch_df.filter(
            col("row_id").isNotNull() & (col("discount") > limit)
        )
        with cached(over_limit_df.select(*_ID_COLUMNS, *_MEASURE_COLUMNS)) as lines_df:
            new_lines_df = alert_table.first_unseen(
                lines_df, batch_id, order_by=["arrival_no"]
            )
            lookup_df = prefilter_by_keys(segments_df, lines_df, ["customer_id"])
            alerts_df = lookup_join(
                new_lines_df,
                lookup_df,
                ["customer_id"],
                ["row_id"],
                "left",
                keys_like=lines_df,
            )
            is_loss = (col("profit") < 0).alias("is_loss")
            alert_table.write(
                alerts_df.select(
                    *_ID_COLUMNS, "stored_segment", *_MEASURE_COLUMNS, is_loss
                ),
                batch_id,
            )

    return start_job(feed, output, process_batch, interval)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return all alerts raised so far."""
    return _alert_table(output).read(spark)


def _alert_table(output: str) -> KeyedAppendTable:
    return KeyedAppendTable(f"{output}/alerts", keys=["row_id"])
