"""Query entry points that fit each model from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.orders import prepare_capped_lines
from tillstar.models import forecast, loss_lines, regression, repeat_purchase
from tillstar.sources.tables import read_order_sheet
from tillstar.storage import resolve_output_folder
from tillstar.warehouse.star import StarSchema


def profit_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress capped line profit on sales, quantity, discount and shipping duration."""
    return regression.fit_least_squares(
        prepare_capped_lines(read_order_sheet(spark, data_dir))
    )


def discount_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sub-category's break-even discount, as a basis for discount limits."""
    return regression.discount_break_even(StarSchema.from_folder(spark, data_dir))


def loss_line_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the loss probability of each line in the latest year, training on earlier years."""
    model_path = f"{resolve_output_folder(spark, output)}/loss_model"
    return loss_lines.train_and_score_latest_year(
        StarSchema.from_folder(spark, data_dir), model_path
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within a year of their first order."""
    model_path = f"{resolve_output_folder(spark, output)}/repeat_model"
    return repeat_purchase.train_and_score_customers(
        StarSchema.from_folder(spark, data_dir), model_path
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 months of sales per sub-category and backtest on the latest 12."""
    return forecast.forecast_sales(StarSchema.from_folder(spark, data_dir))
