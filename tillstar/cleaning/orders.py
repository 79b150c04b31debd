"""The standard cleaning pipeline for order lines, shared by all exploratory analyses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.cleaning.features import (
    TIER_QUANTILES,
    TierThresholds,
    with_line_features,
)
from tillstar.cleaning.missing import fill_missing
from tillstar.cleaning.outliers import (
    IQR_FACTOR,
    QUARTILES,
    Fences,
    cap_outliers,
    clip_to_fences,
)
from tillstar.operators.quantiles import exact_quantiles

# The default for missing postal codes, the measures whose outliers are capped, and
# the low-cardinality string columns.
DEFAULT_FILLS = {"postal_code": 5401}
CAPPED_COLUMNS = ("sales", "profit")
CATEGORICAL_COLUMNS = (
    "ship_mode",
    "segment",
    "region",
    "category",
    "sub_category",
    "sales_category",
)


def clean_orders(
    lines: DataFrame,
    fills: Mapping[str, object] = DEFAULT_FILLS,
    factor: float = IQR_FACTOR,
    date_format: str | None = None,
) -> DataFrame:
    """Drop index columns, fill missing values, cap sales and profit, then derive features.

    Every row is kept. Tier thresholds for capped sales come from the same scans as the IQR fences,
    and the input rows are never shuffled. Raises ``ValueError`` if the thresholds are equal.
    """
    filled_df = fill_missing(lines, fills)
    quantiles = exact_quantiles(
        filled_df, {"sales": QUARTILES + TIER_QUANTILES, "profit": QUARTILES}
    )
    fences = {name: Fences.of(quantiles[name], factor) for name in CAPPED_COLUMNS}
    thresholds = TierThresholds()
    if quantiles["sales"].count:
        capped = [
            quantiles["sales"].at[p].clipped(*fences["sales"]) for p in TIER_QUANTILES
        ]
        thresholds = TierThresholds(*(quantile.value for quantile in capped))
    features_df = with_line_features(
        clip_to_fences(filled_df, fences), date_format=date_format
    )
    return features_df.withColumn("sales_category", thresholds.tier_name(col("sales")))


def prepare_capped_lines(
    lines: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS
) -> DataFrame:
    """Cap only ``columns`` and add row-level features, as lightweight cleaning for one analysis."""
    return with_line_features(cap_outliers(lines, columns))
