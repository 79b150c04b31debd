"""Predict loss-making order lines from features available at order time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, signum

from tillstar.models.logistic import Classifier, log2_bucket
from tillstar.storage import materialize
from tillstar.warehouse.star import StarSchema


def score_lines(lines: DataFrame, model_path: str, key: str = "sales_key") -> DataFrame:
    """Add ``loss_probability`` based on discount, quantity, sales, category and sub-category."""
    return _build_classifier().score(lines, model_path, "loss_probability", [key])


def train_and_score_latest_year(star: StarSchema, model_path: str) -> DataFrame:
    """Train on all years but the latest, save the model, and score the latest year.

    Previous model versions are retained. With only one year of data, no model is trained or saved
    and every line gets a probability of 0.5.
    """
    split_date = date(_get_latest_year(star) or date.max.year, 1, 1)
    train_lines = _build_labelled_lines(
        star.ordered_between(date.min, split_date - timedelta(days=1))
    )
    holdout_lines = _build_labelled_lines(star.ordered_between(split_date, date.max))
    if _build_classifier().train(train_lines, "is_loss", model_path):
        scored = score_lines(materialize(holdout_lines), model_path)
    else:
        scored = holdout_lines.withColumn("loss_probability", lit(0.5))
    return scored.select("sales_key", "is_loss", "loss_probability")


def _get_latest_year(star: StarSchema) -> int | None:
    return (
        star.fact.join(star.order_dates, "order_date_key")
        .groupBy("product_key")
        .agg(F.max("calendar_year").alias("year"))
        .join(star.products, "product_key", "left_semi")
        .agg(F.max("year"))
        .first()[0]
    )


def _build_labelled_lines(star: StarSchema) -> DataFrame:
    dated_lines = star.fact.join(star.order_dates, "order_date_key", "left_semi")
    lines = star.join_products(dated_lines, "category", "sub_category")
    feature_cols = ("category", "sub_category", "sales", "quantity", "discount")
    return lines.select(
        "sales_key", *feature_cols, (col("profit") < 0).alias("is_loss")
    )


def _build_classifier() -> Classifier:
    """Cross features with the sign of sales, as credits reverse a sale and free lines have no price."""
    return Classifier(
        case={
            "direction": signum("sales").cast("int"),
            "sales_band": log2_bucket("sales"),
            "quantity_band": log2_bucket("quantity"),
            **{name: col(name) for name in ("category", "sub_category", "discount")},
        },
        terms={
            "kind": col("direction").cast("string"),
            "kind_category": concat_ws("|", "direction", "category"),
            "kind_sub_category": concat_ws(
                "|", "direction", "category", "sub_category"
            ),
            "signed_discount": col("discount").cast("double") * col("direction"),
            "sales_band": col("sales_band"),
            "quantity_band": col("quantity_band"),
        },
    )
