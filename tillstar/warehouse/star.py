"""Read access to the star schema for reports."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, floor

from tillstar.functions.dates import month_start
from tillstar.functions.money import sales_and_profit
from tillstar.operators.joins import find_hot_keys, is_broadcastable, lookup_join
from tillstar.schema import FACT
from tillstar.session import map_concurrently
from tillstar.sources.tables import read_table
from tillstar.storage import materialize

ORDER_YEAR = "order_year"
ORDER_MONTH = "order_month_key"

# Supported fact partition columns, each mapped to its divisor for the yyyyMMdd order date key.
DATE_PARTITIONS = {ORDER_YEAR: 10_000, ORDER_MONTH: 100}


def date_partition(name: str) -> Column:
    """Derive the ``ORDER_YEAR`` or ``ORDER_MONTH`` partition value from ``order_date_key``."""
    return floor(col("order_date_key") / DATE_PARTITIONS[name]).cast("int")


class StarSchema:
    """The sales fact table and its five dimensions, each loaded on first use.

    Foreign keys are not enforced, so joining a dimension drops orphaned facts. No join hints are
    used: Spark broadcasts a dimension as long as its files are small. Customers and products grow
    with the business and have skewed keys, so reports either aggregate the facts by key before
    joining, or use :meth:`join_customers` and :meth:`join_products`.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Create a star schema backed by the tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def locations(self) -> DataFrame:
        return self.table("dim_location")

    @property
    def ship_modes(self) -> DataFrame:
        return self.table("dim_ship_mode")

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_date")

    @cached_property
    def order_dates(self) -> DataFrame:
        """The date dimension in its role as order date."""
        return self.dates.select(
            col("date_key").alias("order_date_key"),
            col("full_date").alias("order_date"),
            month_start("full_date").alias("year_month"),
            "month_name",
            "calendar_year",
        )

    @cached_property
    def ship_dates(self) -> DataFrame:
        """The date dimension in its role as ship date."""
        return self.dates.select(
            col("date_key").alias("ship_date_key"), col("full_date").alias("ship_date")
        )

    @cached_property
    def by_customer(self) -> DataFrame:
        """Distinct order count, sales and profit per customer key in the fact table."""
        return self.fact.groupBy("customer_key").agg(
            count_distinct("order_id").alias("order_count"), *sales_and_profit()
        )

    @cached_property
    def by_product(self) -> DataFrame:
        """Sales and profit per product key in the fact table."""
        return self.fact.groupBy("product_key").agg(*sales_and_profit())

    @cached_property
    def by_month(self) -> DataFrame:
        """Sales and profit per order month in the fact table."""
        return (
            self.fact.join(self.order_dates, "order_date_key")
            .groupBy("year_month", "calendar_year", "month_name")
            .agg(*sales_and_profit())
        )

    def with_stored_totals(self) -> StarSchema:
        """Return a copy with the three ``by_*`` aggregates materialized for reuse by reports."""
        star = copy.copy(self)
        star.by_customer, star.by_product, star.by_month = map_concurrently(
            self.fact.sparkSession,
            materialize,
            [self.by_customer, self.by_product, self.by_month],
        )
        return star

    def with_fact(self, fact: DataFrame) -> StarSchema:
        """Return a star schema with the same dimensions and ``fact`` as its fact table."""
        return StarSchema(lambda name: fact if name == FACT else self.table(name))

    def ordered_between(self, start: date, end: date) -> StarSchema:
        """Return a star schema with its facts filtered to an inclusive order date range.

        Filters apply to the fact table's own date key and partition columns to allow file skipping.
        """
        start_key, end_key = (
            day.year * 10_000 + day.month * 100 + day.day for day in (start, end)
        )
        facts = self.fact.filter(col("order_date_key").between(start_key, end_key))
        for name, divisor in DATE_PARTITIONS.items():
            if name in facts.columns:
                facts = facts.filter(
                    col(name).between(start_key // divisor, end_key // divisor)
                )
        return self.with_fact(facts)

    def partitions_of(self, dates: DataFrame) -> DataFrame:
        """Prune the fact table to the partitions covering each ``order_date_key`` in ``dates``."""
        partition_columns = [
            name for name in DATE_PARTITIONS if name in self.fact.columns
        ]
        if not partition_columns:
            return self.fact
        # Safe to collect: there is at most one row per calendar month or year.
        partitions = (
            dates.select(date_partition(partition_columns[-1])).distinct().collect()
        )
        return self.fact.filter(
            col(partition_columns[-1]).isin([row[0] for row in partitions])
        )

    def find_hot_members(self) -> None:
        """Detect hot customer and product keys from one fact sample, for reports that join both."""
        dimensions = {"customer_key": self.customers, "product_key": self.products}
        find_hot_keys(
            self.fact,
            [[key] for key, table in dimensions.items() if not is_broadcastable(table)],
        )

    def join_customers(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add customer attributes to rows at fact or order grain using a skew-aware join."""
        return self._join(df, self.customers, "customer_key", attributes)

    def join_products(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add product attributes to rows at fact or order grain using a skew-aware join."""
        return self._join(df, self.products, "product_key", attributes)

    def _join(
        self, df: DataFrame, dim_df: DataFrame, key: str, attributes: Sequence[str]
    ) -> DataFrame:
        grain = "sales_key" if "sales_key" in df.columns else "order_id"
        return lookup_join(
            df, dim_df.select(key, *attributes), [key], [grain], keys_like=self.fact
        )
