"""Least-squares profit regressions, each fitted from a few moments computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, try_divide, when

from tillstar.functions.columns import named
from tillstar.schema import BIGINT, DOUBLE, TEXT, struct_of
from tillstar.session import create_small_dataframe
from tillstar.warehouse.star import StarSchema

PROFIT_PREDICTORS = ("sales", "quantity", "discount", "shipping_duration")

# Predictors whose correlation matrix has an eigenvalue below this are collinear.
_COLLINEARITY_TOLERANCE = 1e-12
# A margin that falls by less than this per unit of discount is treated as constant.
_SLOPE_TOLERANCE = 1e-9

_FIT_SCHEMA = struct_of(
    term=TEXT, coefficient=DOUBLE, num_rows=BIGINT, r_squared=DOUBLE
)


def fit_least_squares(
    df: DataFrame, target: str = "profit", predictors: Sequence[str] = PROFIT_PREDICTORS
) -> DataFrame:
    """Return the ordinary least squares intercept and coefficients, skipping incomplete rows.

    These and ``r_squared`` are null if the solution is not unique, whereas Spark's built-in
    estimator would return one of the many solutions.
    """
    cols = [named(name).cast("double") for name in (*predictors, target)]
    complete_rows = df.select(*map(named, (*predictors, target))).dropna()
    num_rows, means, has_variance, upper_triangle = complete_rows.agg(
        count("*"),
        array(*map(avg, cols)),
        array(*(F.min(col) < F.max(col) for col in cols)),
        array(*(covar_pop(a, b) for a, b in combinations_with_replacement(cols, 2))),
    ).first()
    coefficients, r_squared = [None] * len(cols), None
    if all(has_variance[:-1]):
        covariance = np.zeros((len(cols), len(cols)))
        covariance[np.triu_indices(len(cols))] = upper_triangle
        slopes = _solve_coefficients(covariance + np.triu(covariance, 1).T)
        if slopes is not None:
            coefficients = [means[-1] - slopes @ means[:-1], *slopes]
            r_squared = (
                slopes @ covariance[:-1, -1] / covariance[-1, -1]
                if has_variance[-1]
                else None
            )
    terms = zip(("intercept", *predictors), coefficients, strict=True)
    return create_small_dataframe(
        df.sparkSession, [(*term, num_rows, r_squared) for term in terms], _FIT_SCHEMA
    )


def discount_break_even(star: StarSchema) -> DataFrame:
    """Regress margin on discount per sub-category and solve for the break-even discount.

    Only lines with positive sales are included. The fit is null with a single distinct discount,
    and the break-even discount is null unless the slope is negative.
    """
    # Discounts have two decimal places, so pre-aggregating leaves few rows per sub-category.
    by_discount = (
        star.fact.filter(F.col("sales") > 0)
        .groupBy("product_key", "discount")
        .agg(
            count("*").alias("lines"),
            F.sum(F.col("profit").cast("double") / F.col("sales").cast("double")).alias(
                "margins"
            ),
        )
        .join(star.products, "product_key")
        .groupBy(
            "category",
            "sub_category",
            F.col("discount").cast("double").alias("discount"),
        )
        .agg(F.sum("lines").alias("lines"), F.sum("margins").alias("margins"))
    )
    window = Window.partitionBy("category", "sub_category")
    num_lines = F.col("lines")
    margin_sum = F.col("margins")
    deviation = F.col("discount") - F.col("centre")
    with_means = by_discount.withColumns(
        {
            "centre": F.sum(num_lines * F.col("discount")).over(window)
            / F.sum(num_lines).over(window),
            "mean_margin": F.sum(margin_sum).over(window)
            / F.sum(num_lines).over(window),
        }
    )
    slope = when(
        count("*") > 1,
        try_divide(
            F.sum(deviation * (margin_sum - num_lines * F.col("mean_margin"))),
            F.sum(num_lines * deviation * deviation),
        ),
    )
    intercept = F.max("mean_margin") - slope * F.max("centre")
    return with_means.groupBy("category", "sub_category").agg(
        F.sum(num_lines).alias("num_order_lines"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        when(slope < -_SLOPE_TOLERANCE, try_divide(-intercept, slope)).alias(
            "break_even_discount"
        ),
    )


def _solve_coefficients(covariance: np.ndarray) -> np.ndarray | None:
    """Return the slopes of the last variable on the others, or ``None`` if those are collinear."""
    stddev = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
