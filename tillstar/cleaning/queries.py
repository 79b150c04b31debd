"""Queries that run individual cleaning steps on the order sheet in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning import features, missing, narrowing, outliers, profiling
from tillstar.cleaning.orders import CAPPED_COLUMNS, CATEGORICAL_COLUMNS, DEFAULT_FILLS
from tillstar.sources.tables import read_order_sheet
from tillstar.storage import resolve_output_folder, write_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order sheet's shape, and each column's type and missing count."""
    return profiling.profile(read_order_sheet(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the order sheet."""
    return profiling.preview(read_order_sheet(spark, data_dir), order_by="unnamed_0")


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the index columns and fill missing postal codes."""
    return missing.fill_missing(read_order_sheet(spark, data_dir), DEFAULT_FILLS)


def outliers_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip sales and profit to their IQR fences."""
    return outliers.cap_outliers(read_order_sheet(spark, data_dir), CAPPED_COLUMNS)


def outliers_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sales outliers, then remove profit outliers from the remaining rows."""
    return outliers.remove_outliers(read_order_sheet(spark, data_dir), CAPPED_COLUMNS)


def outliers_remove_until_stable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove outliers until convergence, write the remaining rows and report each iteration."""
    result = outliers.remove_until_stable(
        read_order_sheet(spark, data_dir), CAPPED_COLUMNS
    )
    write_table(result.rows, resolve_output_folder(spark, output), "trimmed")
    return result.report


def approx_outliers_cap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cap outliers at approximate IQR fences, write the result and report the fences."""
    result = outliers.cap_approximately(
        read_order_sheet(spark, data_dir), CAPPED_COLUMNS
    )
    write_table(result.rows, resolve_output_folder(spark, output), "capped")
    return result.report


def capping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of capping per sub-category, to reconcile cleaned and raw totals."""
    orders_df = read_order_sheet(spark, data_dir)
    return outliers.capping_effect(orders_df, "sub_category", CAPPED_COLUMNS)


def sales_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sales tier to each order line."""
    orders_df = read_order_sheet(spark, data_dir)
    return features.with_sales_tiers(orders_df.select("unnamed_0", "row_id", "sales"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add shipping duration, profit margin, date parts and sales tier to the uncapped sheet."""
    return features.with_features(read_order_sheet(spark, data_dir))


def narrow_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downcast numeric columns, write the result and report each column's type."""
    orders_df = read_order_sheet(spark, data_dir)
    narrowed_df = write_table(
        narrowing.downcast_numeric_columns(orders_df),
        resolve_output_folder(spark, output),
        "narrowed",
    )
    return narrowing.narrowing_report(orders_df, narrowed_df, CATEGORICAL_COLUMNS)
