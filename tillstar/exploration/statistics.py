"""Descriptive statistics and KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    concat,
    count,
    count_distinct,
    format_number,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tillstar.cleaning.missing import nan_to_null
from tillstar.cleaning.outliers import FENCE_TOLERANCE, IQR_FACTOR
from tillstar.functions.columns import explode_records, named
from tillstar.operators.joins import lookup_join
from tillstar.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    grouped_quantiles,
    value_distribution,
)
from tillstar.storage import materialize

MEASURES = (
    "sales",
    "profit",
    "quantity",
    "discount",
    "shipping_duration",
    "profit_margin",
)

_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_BOX = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_EXACT_DECIMAL_TYPE = DecimalType(28, 12)


def summary_statistics(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return the count, mean, sample standard deviation, range and exact quartiles per column."""
    quantiles = exact_quantiles(
        df, dict.fromkeys(columns, tuple(_PERCENTILES.values()))
    )

    def summarize_column(name: str) -> Column:
        value = named(name).cast("double")
        quartiles = {p: quantile.value for p, quantile in quantiles[name].at.items()}
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            *(
                lit(quartiles.get(p)).cast("double").alias(label)
                for label, p in _PERCENTILES.items()
            ),
            F.max(value).alias("max_value"),
        )

    summaries = array(*map(summarize_column, columns))
    return nan_to_null(df).agg(summaries.alias("summaries")).select(inline("summaries"))


def round_for_display(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round all double columns to ``scale`` decimal places using HALF_EVEN rounding."""
    return df.withColumns(
        {
            name: bround(named(name), scale)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def kpi_summary(
    df: DataFrame,
    sales: str = "sales",
    profit: str = "profit",
    order_id: str = "order_id",
    quantity: str = "quantity",
    duration: str = "shipping_duration",
) -> DataFrame:
    """Return six KPIs as formatted ``(metric, value)`` strings. Undefined values are null.

    Amounts are summed as decimals; with doubles, the cents would depend on row order.
    """
    totals = nan_to_null(df).agg(
        zeroifnull(F.sum(named(sales).cast(_EXACT_DECIMAL_TYPE))).alias("sales"),
        zeroifnull(F.sum(named(profit).cast(_EXACT_DECIMAL_TYPE))).alias("profit"),
        count_distinct(named(order_id)).alias("orders"),
        zeroifnull(F.sum(named(quantity))).alias("units"),
        avg(named(duration)).alias("days"),
    )

    def format_currency(amount: str) -> Column:
        return concat(lit("$"), format_number(F.round(amount, 2), 2))

    def format_or_null(pattern: str, number: Column) -> Column:
        return when(number.isNotNull(), format_string(pattern, number.cast("double")))

    margin = try_divide(col("profit").cast("double"), col("sales").cast("double"))
    # Map each KPI label to its formatted value.
    kpis = {
        "Total Revenue": format_currency("sales"),
        "Total Profit": format_currency("profit"),
        "Overall Profit Margin": format_or_null("%.2f%%", margin * 100),
        "Total Orders": format_number("orders", 0),
        "Units Sold": format_number("units", 0),
        "Avg Shipping Time": format_or_null("%.1f Days", col("days")),
    }
    return totals.select(
        explode_records({"metric": name, "value": v} for name, v in kpis.items())
    )


def box_statistics(
    df: DataFrame, group_col: str, value_col: str, iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute exact box plot statistics for a column in each group.

    Whiskers extend to the most extreme values within ``iqr_factor`` interquartile ranges of the
    box, and never end inside it. The input is scanned once; later steps use distinct value counts.
    """
    distribution = value_distribution(df, [group_col], value_col)
    quartiles_df = materialize(grouped_quantiles(distribution, [group_col], _BOX))
    fence_offset = (col("q3") - col("q1")) * iqr_factor
    is_inlier = col("value").between(
        col("q1") - fence_offset - FENCE_TOLERANCE,
        col("q3") + fence_offset + FENCE_TOLERANCE,
    )
    return (
        lookup_join(distribution, quartiles_df, [group_col], spread_by=["value"])
        .groupBy(group_col, *_BOX)
        .agg(
            least(F.min(when(is_inlier, col("value"))), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, col("value"))), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("num_outliers"),
        )
    )


def approx_quartiles(
    df: DataFrame, group_col: str, value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Return each group's exact count and range, and quartiles with ``1 / accuracy`` rank error."""
    values = df.select(
        named(group_col).alias("group"), named(value_col).cast("double").alias("value")
    )
    return approx_quantiles(values, list(_BOX.values()), accuracy).select(
        col("group").alias(group_col),
        col("count").alias("value_count"),
        col("min").alias(f"min_{value_col}"),
        *(get("quantiles", index).alias(name) for index, name in enumerate(_BOX)),
        col("max").alias(f"max_{value_col}"),
    )
