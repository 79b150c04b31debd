"""Insert-only dimension loads. Existing members and their surrogate keys never change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    dayofmonth,
    explode,
    greatest,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
    zeroifnull,
)

from tillstar.functions.columns import any_of
from tillstar.functions.dates import date_key
from tillstar.operators.groups import first_per_key
from tillstar.operators.joins import KeyProfile, prefilter_by_keys
from tillstar.operators.ordering import number_rows
from tillstar.session import run_concurrently
from tillstar.storage import cached, materialize
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.star import StarSchema


class MemberConflictError(ValueError):
    """A batch has conflicting attributes for a new member. Never raised for existing members."""


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are identified by an exact match on the natural key."""

    table: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    def mentions(self, lines: DataFrame) -> DataFrame:
        """Return one row per member reference in ``lines``, including the member's columns."""
        return lines

    def offered_by(self, lines: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Return distinct members, keeping the first row per natural key if ``order_by`` is set."""
        columns = [*self.natural_key, *self.attributes]
        if self.attributes and order_by:
            candidates = self.mentions(lines).select(*columns, *order_by)
            return first_per_key(candidates, self.natural_key, order_by).select(
                *columns
            )
        return self.mentions(lines).select(*columns).distinct()

    def unseen_members(
        self,
        lines: DataFrame,
        dim_df: DataFrame,
        order_by: Sequence[str] = (),
        profile: KeyProfile | None = None,
    ) -> DataFrame:
        """Return the members in ``lines`` that are not in ``dim_df``, without surrogate keys."""
        keys = list(self.natural_key)
        existing_keys = prefilter_by_keys(
            dim_df.select(*keys), self.mentions(lines), keys, profile
        )
        return self.offered_by(lines, order_by).join(existing_keys, keys, "left_anti")

    def count_checked(self, members: DataFrame) -> int:
        """Count new members, raising :class:`MemberConflictError` on a duplicate natural key."""
        if not self.attributes:
            return members.count()
        duplicate_key = when(col("count") > 1, struct(*self.natural_key))
        key_counts = members.groupBy(*self.natural_key).count()
        member_count, example = key_counts.agg(count("*"), F.min(duplicate_key)).first()
        if example:
            raise MemberConflictError(
                f"the new member {example.asDict()} is described in two ways"
            )
        return member_count

    def with_keys(self, members: DataFrame, highest_key: int) -> DataFrame:
        """Assign sequential surrogate keys to new members, starting after ``highest_key``."""
        return number_rows(members, self.key, self.natural_key, after=highest_key)

    def build_from_history(self, feed: DataFrame) -> DataFrame:
        """Backfill the dimension from all deliveries in a single pass.

        Surrogate keys start at 1 and follow ``first_load_no`` order, so later deliveries do not
        affect the keys of earlier members. Lines with a null in the natural key are ignored.
        """
        members = materialize(
            feed.dropna(subset=list(self.natural_key))
            .groupBy(*self.natural_key)
            .agg(F.min("load_no").alias("first_load_no"))
        )
        return number_rows(
            members, self.key, self.natural_key, order_by=["first_load_no"]
        )


class DateDimension(Dimension):
    """A dimension of order and ship dates, keyed by the date in yyyyMMdd format."""

    def mentions(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            explode(array("order_date", "ship_date")).alias("full_date")
        )

    def with_keys(self, members: DataFrame, highest_key: int) -> DataFrame:
        # There is at most one row per calendar day, so a single output file is enough.
        return members.coalesce(1).select(
            date_key("full_date").alias(self.key),
            "full_date",
            dayofmonth("full_date").alias("day_num"),
            month("full_date").alias("month_num"),
            date_format("full_date", "MMMM").alias("month_name"),
            quarter("full_date").alias("calendar_quarter"),
            year("full_date").alias("calendar_year"),
        )


CUSTOMER = Dimension(
    "dim_customer", "customer_key", ("customer_id",), ("customer_name", "segment")
)
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    ("product_id", "product_name", "category", "sub_category"),
)
LOCATION = Dimension(
    "dim_location",
    "location_key",
    ("city", "state", "postal_code", "region", "country"),
)
SHIP_MODE = Dimension("dim_ship_mode", "ship_mode_key", ("ship_mode",))
DATE = DateDimension("dim_date", "date_key", ("full_date",))

LOOKUP_DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, SHIP_MODE)
DIMENSIONS = (*LOOKUP_DIMENSIONS, DATE)


def load_dimensions(
    warehouse: Warehouse,
    lines: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    order_by: Sequence[str] = (),
    keys_in_use: Mapping[str, int] | None = None,
    profile: KeyProfile | None = None,
) -> list[int]:
    """Append the new members in ``lines`` and return the inserted row count per dimension.

    If a new member has conflicting attributes, the first row by ``order_by`` is kept. Without
    ``order_by``, :class:`MemberConflictError` is raised before anything is written. Pass
    ``keys_in_use`` to reuse a result of :func:`get_max_surrogate_keys`, and ``profile`` to share
    the key profile of ``lines`` with other steps.
    """
    spark = warehouse.spark
    warehouse.refresh()
    with ExitStack() as cache_stack:

        def find_new_members(dimension: Dimension) -> DataFrame | None:
            dim_df = warehouse.table(dimension.table)
            new_members = dimension.unseen_members(lines, dim_df, order_by, profile)
            cached_members = cache_stack.enter_context(cached(new_members))
            return cached_members if dimension.count_checked(cached_members) else None

        max_keys, *members_per_dimension = run_concurrently(
            spark,
            lambda: keys_in_use or get_max_surrogate_keys(warehouse.star()),
            *(partial(find_new_members, dimension) for dimension in dimensions),
        )

        def append_members(dimension: Dimension, members: DataFrame | None) -> int:
            if members is None:
                return 0
            keyed_members = dimension.with_keys(members, max_keys.get(dimension.key, 0))
            return warehouse.append(dimension.table, keyed_members)

        inserts = zip(dimensions, members_per_dimension, strict=True)
        return run_concurrently(
            spark, *(partial(append_members, *insert) for insert in inserts)
        )


def get_max_surrogate_keys(star: StarSchema) -> dict[str, int]:
    """Return the maximum value in use for each surrogate key, or 0 if there is none.

    A deleted member's key is still in use while a fact references it, since reusing the key would
    link that fact to the wrong member. Parquet statistics let the scan skip nearly all fact data.
    """
    keys = [dimension.key for dimension in LOOKUP_DIMENSIONS]
    dim_keys = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            star.table(dimension.table).select(dimension.key)
            for dimension in LOOKUP_DIMENSIONS
        ),
    )
    max_dim_keys = dim_keys.agg(
        *(zeroifnull(F.max(key)).alias(key) for key in keys)
    ).first()
    facts_above_max = star.fact.filter(
        any_of(col(key) > max_dim_keys[key] for key in keys)
    )
    max_key_exprs = [
        greatest(F.max(key), lit(max_dim_keys[key])).alias(key) for key in keys
    ]
    return facts_above_max.agg(*max_key_exprs).first().asDict()
