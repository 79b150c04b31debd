"""Order line features: shipping duration, profit margin, date parts and sales tier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, month, try_divide, when, year

from tillstar.cleaning.missing import nan_to_null
from tillstar.functions.columns import named
from tillstar.functions.dates import elapsed_days, month_start, parse_timestamp
from tillstar.operators.quantiles import exact_quantiles

# Sales tiers in ascending order, and the quantiles that separate them.
SALES_TIERS = ("Low", "Medium", "High")
TIER_QUANTILES = (0.33, 0.66)


@dataclass(frozen=True)
class TierThresholds:
    """Inclusive upper bounds of the low and medium tiers; ``None`` if there are no sales."""

    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if self.low is not None and self.low == self.high:
            raise ValueError(
                f"Sales cannot be split into three tiers: both cuts are {self.low}, "
                "because about a third or more of the lines have that amount."
            )

    def tier_order(self, sales: Column) -> Column:
        """Return tier 1, 2 or 3, or null for null sales. Equal values always share a tier."""
        return (
            when(sales <= self.low, 1)
            .when(sales <= self.high, 2)
            .when(sales > self.high, 3)
        )

    def tier_name(self, sales: Column) -> Column:
        return get(lit(list(SALES_TIERS)), self.tier_order(sales) - 1)


def compute_tier_thresholds(df: DataFrame, sales: str = "sales") -> TierThresholds:
    """Compute tier thresholds from exact quantiles. Raises ``ValueError`` if they are equal."""
    quantiles = exact_quantiles(df, {sales: TIER_QUANTILES})[sales]
    return TierThresholds(*(quantile.value for quantile in quantiles.at.values()))


def with_sales_tiers(df: DataFrame, sales: str = "sales") -> DataFrame:
    """Add the sales tier name, its ordinal and both tier thresholds to each row."""
    thresholds = compute_tier_thresholds(df, sales)
    return nan_to_null(df).withColumns(
        {
            "low_cut": lit(thresholds.low).cast("double"),
            "high_cut": lit(thresholds.high).cast("double"),
            "sales_category": thresholds.tier_name(named(sales)),
            "tier_order": thresholds.tier_order(named(sales)),
        }
    )


def with_line_features(
    df: DataFrame,
    ordered: str = "order_date",
    shipped: str = "ship_date",
    sales: str = "sales",
    profit: str = "profit",
    date_format: str | None = None,
) -> DataFrame:
    """Add the row-level features, which need no extra scan of the table.

    String dates are parsed first. An undefined profit margin defaults to 0.
    """
    string_date_columns = [
        name for name in (ordered, shipped) if (name, "string") in df.dtypes
    ]
    parsed_df = nan_to_null(df).withColumns(
        {name: parse_timestamp(name, date_format) for name in string_date_columns}
    )
    margin = try_divide(named(profit).cast("double"), named(sales).cast("double"))
    return parsed_df.withColumns(
        {
            "shipping_duration": elapsed_days(named(ordered), named(shipped)),
            "profit_margin": when(F.abs(margin) < float("inf"), margin).otherwise(0.0),
            "order_month": month(named(ordered)),
            "order_year": year(named(ordered)),
            "year_month": month_start(named(ordered)),
        }
    )


def with_features(
    df: DataFrame,
    ordered: str = "order_date",
    shipped: str = "ship_date",
    sales: str = "sales",
    profit: str = "profit",
    date_format: str | None = None,
) -> DataFrame:
    """Add the row-level features and ``sales_category``."""
    features_df = with_line_features(df, ordered, shipped, sales, profit, date_format)
    return features_df.withColumn(
        "sales_category", compute_tier_thresholds(df, sales).tier_name(named(sales))
    )
