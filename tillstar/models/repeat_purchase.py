"""Predict repeat purchases from a customer's segment and first-day orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    row_number,
    when,
)

from tillstar.functions.money import sales_and_profit
from tillstar.models.logistic import Classifier, log2_bucket
from tillstar.storage import materialize
from tillstar.warehouse.star import StarSchema

HORIZON_DAYS = 365


def get_first_purchases(star: StarSchema) -> DataFrame:
    """Return each customer's first purchase day, labelled by repeat purchase within the horizon.

    The ``came_back`` label is null if the horizon extends past the latest order. Lines are first
    aggregated by day, so even the largest window partition has at most one row per calendar day.
    """
    window = Window.partitionBy("customer_key").orderBy("order_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_purchases = materialize(
        star.fact.join(star.order_dates, "order_date_key")
        .groupBy("customer_key", "order_date")
        .agg(
            count("*").alias("lines"),
            F.max("discount").alias("discount"),
            *sales_and_profit(),
        )
        .withColumns(
            {
                "visit_no": row_number().over(window),
                "second_date": lead("order_date").over(window),
                "last_date": F.max("order_date").over(unbounded_window),
            }
        )
        .filter(col("visit_no") == 1)
        .join(star.customers.select("customer_key", "segment"), "customer_key")
    )
    latest_date = lit(first_purchases.agg(F.max("last_date")).first()[0]).cast("date")
    has_repurchased = coalesce(
        datediff("second_date", "order_date") <= HORIZON_DAYS, lit(False)
    )
    return first_purchases.select(
        "customer_key",
        "segment",
        col("order_date").alias("first_order_date"),
        "lines",
        "discount",
        "total_sales",
        "total_profit",
        when(
            datediff(latest_date, "order_date") >= HORIZON_DAYS, has_repurchased
        ).alias("came_back"),
    )


def score_customers(first_purchases: DataFrame, model_path: str) -> DataFrame:
    """Add ``repeat_probability`` to rows with the schema returned by :func:`get_first_purchases`."""
    return _build_classifier().score(
        first_purchases, model_path, "repeat_probability", ["customer_key"]
    )


def train_and_score_customers(star: StarSchema, model_path: str) -> DataFrame:
    """Train on labelled customers, save the model, and score every customer with a purchase.

    Previous model versions are retained. Without labels, no model is saved and all scores are null.
    """
    first_purchases = get_first_purchases(star)
    if _build_classifier().train(first_purchases, "came_back", model_path):
        scored = score_customers(first_purchases, model_path)
    else:
        scored = first_purchases.withColumn(
            "repeat_probability", lit(None).cast("double")
        )
    return scored.select(
        "customer_key", "first_order_date", "came_back", "repeat_probability"
    )


def _build_classifier() -> Classifier:
    case = {
        "segment": col("segment"),
        "lines_band": log2_bucket("lines"),
        "sales_band": log2_bucket("total_sales"),
        "deepest_discount": col("discount").cast("double"),
        "lost_money": (col("total_profit") < 0).cast("int"),
    }
    return Classifier(case, terms={name: col(name) for name in case})
