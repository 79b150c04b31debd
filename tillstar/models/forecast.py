"""Twelve-month sales forecasts per sub-category, with a backtest on the latest twelve months.

Monthly sales per sub-category are noisy, so a global trend and seasonality are estimated first.
Each sub-category then gets its own level, with its trend and seasonality shrunk toward the global
estimates according to its noise: strongly with few order lines, weakly with many. A month with no
fact rows at all is treated as missing data rather than zero sales.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.functions.columns import explode_records
from tillstar.functions.dates import months_apart
from tillstar.functions.money import TOTAL_TYPE, sum_line_amounts, total
from tillstar.schema import DOUBLE, INT, TEXT, struct_of
from tillstar.session import create_small_dataframe
from tillstar.storage import materialize
from tillstar.warehouse.star import StarSchema

SEASON_LENGTH = 12

# Inclusive training cutoff for each forecast kind, as an offset from the latest month (month 0).
LAST_KNOWN_MONTH = {"backtest": -SEASON_LENGTH, "future": 0}

# Prior standard deviations of a sub-category's monthly growth rate and seasonal factors around
# the global estimates.
GROWTH_SPREAD = 0.002
SEASON_SPREAD = 0.05

_MAX_LOG_SHAPE = 30


def forecast_sales(star: StarSchema) -> DataFrame:
    """Return 12 ``backtest`` months with actual sales and 12 ``future`` months per sub-category."""
    monthly = materialize(_aggregate_monthly_sales(star))
    date_range = monthly.agg(F.min("year_month"), F.max("year_month")).first()
    earliest, latest = (lit(month).cast("date") for month in date_range)
    monthly = monthly.withColumn("month", months_apart(latest, "year_month")).drop(
        "year_month"
    )
    kinds = explode_records(
        {"kind": kind, "last_known": cutoff}
        for kind, cutoff in LAST_KNOWN_MONTH.items()
    )
    history = monthly.select("*", kinds).where(col("month") <= col("last_known"))
    months = sequence(
        months_apart(latest, earliest) - SEASON_LENGTH,
        col("last_known") + SEASON_LENGTH,
    )
    grid = (
        monthly.select("sub_category")
        .distinct()
        .select("*", kinds)
        .withColumn("month", explode(months))
        .join(_estimate_trend_seasonality(history), ["kind", "month"])
        .join(monthly, ["sub_category", "month"], "left")
    )
    is_backtest = col("kind") == "backtest"
    return _with_forecast(grid).select(
        "sub_category",
        add_months(latest, "month").alias("year_month"),
        "kind",
        when(is_backtest, zeroifnull("sales").cast(TOTAL_TYPE)).alias("actual_sales"),
        "forecast_sales",
    )


def _aggregate_monthly_sales(star: StarSchema) -> DataFrame:
    """Sum sales by sub-category and month, estimating variance as the sum of squared line amounts."""
    amount = col("sales").cast("double")
    return (
        star.fact.join(star.order_dates, "order_date_key")
        .groupBy("product_key", "year_month")
        .agg(
            sum_line_amounts("sales").alias("sales"),
            F.sum(amount * amount).alias("variance"),
        )
        .join(star.products, "product_key")
        .groupBy("sub_category", "year_month")
        .agg(total("sales").alias("sales"), F.sum("variance").alias("variance"))
    )


def _estimate_trend_seasonality(history: DataFrame) -> DataFrame:
    """Estimate the global multiplier of each training and forecast month, per forecast kind."""
    series_window = Window.partitionBy("kind", "sub_category")
    sales = col("sales").cast("double")
    # Precision weighting keeps a few outlier lines in one sub-category from distorting seasonality.
    weight = try_divide(
        F.sum(sales).over(series_window), F.sum("variance").over(series_window)
    )
    activity = (
        history.select("kind", "month", zeroifnull(sales * weight).alias("activity"))
        .groupBy("kind", "month")
        .agg(F.sum("activity").alias("activity"))
        .toArrow()
        .to_pandas()
    )
    rows = []
    for kind, cutoff in LAST_KNOWN_MONTH.items():
        observed = (
            activity[activity["kind"] == kind]
            .set_index("month")["activity"]
            .sort_index()
        )
        months = np.concatenate([observed.index, cutoff + 1 + np.arange(SEASON_LENGTH)])
        rows += [
            (kind, *pair)
            for pair in zip(
                months, _fit_trend_seasonality(observed, months), strict=True
            )
        ]
    return create_small_dataframe(
        history.sparkSession, rows, struct_of(kind=TEXT, month=INT, shape=DOUBLE)
    )


def _fit_trend_seasonality(activity: pd.Series, months: np.ndarray) -> np.ndarray:
    """Fit an exponential trend with multiplicative seasonality and evaluate it at ``months``."""
    logs = np.log(activity[activity > 0]).rename("log").reset_index()
    if logs.empty:
        return np.ones(len(months))
    month_of_year = logs["month"] % SEASON_LENGTH
    centred = logs - logs.groupby(month_of_year.to_numpy()).transform("mean")
    growth = (centred["month"] @ centred["log"]) / max(
        centred["month"] @ centred["month"], 1
    )
    intercepts = (logs["log"] - growth * logs["month"]).groupby(month_of_year).mean()
    seasonality = (
        (intercepts - intercepts.mean())
        .reindex(months % SEASON_LENGTH, fill_value=0)
        .to_numpy()
    )
    return np.exp(
        np.clip(growth * months + seasonality, -_MAX_LOG_SHAPE, _MAX_LOG_SHAPE)
    )


def _with_forecast(grid: DataFrame) -> DataFrame:
    """Fit each series on its training months and return the remaining months with forecasts."""
    series_window = Window.partitionBy("kind", "sub_category")
    season_window = Window.partitionBy(
        "kind", "sub_category", pmod("month", lit(SEASON_LENGTH))
    )
    is_training = col("month") <= col("last_known")
    multiplier = col("shape")
    level = col("level")
    noise = col("noise")
    adjusted_sales = when(is_training, zeroifnull("sales").cast("double") / multiplier)
    adjusted_variance = when(
        is_training, zeroifnull("variance") / (multiplier * multiplier)
    )
    centred_month = col("age")
    residual = col("excess")
    drift = col("drift")
    # Ridge estimates: the noisier a series, the more its adjustments shrink toward zero.
    growth_adjustment = try_divide(
        F.sum(centred_month * residual).over(series_window),
        F.sum(when(is_training, centred_month * centred_month)).over(series_window)
        + noise / GROWTH_SPREAD**2,
    )
    seasonal_adjustment = try_divide(
        F.sum(residual - drift).over(season_window),
        count(residual).over(season_window) + noise / SEASON_SPREAD**2,
    )
    mean = avg(adjusted_sales).over(series_window)
    return (
        grid.withColumns(
            {
                # Large order lines skew monthly sales, and the median has lower absolute error.
                "level": zeroifnull(
                    (mean + median(adjusted_sales).over(series_window)) / 2
                ),
                "excess": try_divide(adjusted_sales, mean) - 1,
                "noise": try_divide(
                    avg(adjusted_variance).over(series_window), mean * mean
                ),
                "age": col("month")
                - avg(when(is_training, col("month"))).over(series_window),
            }
        )
        .withColumn("drift", zeroifnull(growth_adjustment * centred_month))
        .withColumn(
            "forecast_sales",
            level * multiplier * (1 + drift + zeroifnull(seasonal_adjustment)),
        )
        .where(~is_training)
    )
