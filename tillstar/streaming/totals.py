"""Running sales totals, deduplicated to the first valid arrival of each order line.

Each batch adds its new lines to the previous result version without re-aggregating earlier lines.
Read a result with :func:`tillstar.streaming.tables.read_current_result`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import month_start
from tillstar.functions.money import (
    avg_discount,
    profit_margin_pct,
    sales_and_profit,
    rollup_totals,
    total,
)
from tillstar.schema import LINE_MEASURES
from tillstar.storage import cached
from tillstar.streaming.feed import start_job
from tillstar.streaming.ledger import KeyedAppendTable
from tillstar.streaming.tables import get_result_versions
from tillstar.warehouse.staging import line_rejection_reason

# Stored with the KPIs so the next batch can update the average discount incrementally.
CARRIED_COLUMNS = ("num_order_lines", "discount_total")


def start_monthly_sales(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a job that maintains the line count, sales and profit per order month."""
    result_table = get_result_versions(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        month = month_start("order_date").alias("year_month")
        increment_df = (
            _record_new_lines(batch_df, batch_id, output, month, "sales", "profit")
            .groupBy("year_month")
            .agg(count("*").alias("num_order_lines"), *sales_and_profit())
        )
        monthly_df = (
            result_table.with_previous(increment_df, batch_id)
            .groupBy("year_month")
            .agg(_sum("num_order_lines"), *rollup_totals())
        )
        result_table.write(monthly_df, batch_id)

    return start_job(feed, output, process_batch, interval)


def start_category_year_kpis(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a job that maintains KPIs by category and order year, with exact distinct order counts."""
    group_cols = ["category", "calendar_year"]
    order_ledger = KeyedAppendTable(
        f"{output}/counted_orders", keys=["order_id", *group_cols]
    )
    result_table = get_result_versions(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        year = F.year("order_date").alias("calendar_year")
        lines_df = _record_new_lines(
            batch_df, batch_id, output, "order_id", "category", year, *LINE_MEASURES
        )
        new_orders_df = order_ledger.first_unseen(
            lines_df.select(*order_ledger.keys), batch_id
        )
        order_counts_df = (
            order_ledger.write(new_orders_df, batch_id)
            .groupBy(*group_cols)
            .agg(count("*").alias("total_orders"))
        )
        totals_df = lines_df.groupBy(*group_cols).agg(
            F.sum("quantity").alias("total_units_sold"),
            *sales_and_profit(),
            count("*").alias("num_order_lines"),
            total("discount").alias("discount_total"),
        )
        increment_df = totals_df.unionByName(order_counts_df, allowMissingColumns=True)
        kpis_df = (
            result_table.with_previous(increment_df, batch_id)
            .groupBy(*group_cols)
            .agg(
                _sum("total_orders"),
                _sum("total_units_sold"),
                *rollup_totals(),
                _sum("num_order_lines"),
                total("discount_total").alias("discount_total"),
            )
            .select(
                "*",
                profit_margin_pct(),
                avg_discount("discount_total", "num_order_lines"),
            )
        )
        result_table.write(kpis_df, batch_id)

    return start_job(feed, output, process_batch, interval)


def _record_new_lines(
    batch_df: DataFrame, batch_id: int, output: str, *columns: Column | str
) -> DataFrame:
    """Append the first valid row for each new row ID to the job's ledger and return those rows."""
    ledger = KeyedAppendTable(f"{output}/counted_lines", keys=["row_id"])
    valid_df = batch_df.filter(line_rejection_reason().isNull()).select(
        "row_id", "arrival_no", *columns
    )
    with cached(valid_df):
        return ledger.write(
            ledger.first_unseen(valid_df, batch_id, ["arrival_no"]), batch_id
        )


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)
