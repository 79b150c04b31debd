"""Build small in-memory star schemas without running a warehouse load."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import SparkSession

from tests.support import frame
from tillstar.schema import FACT
from tillstar.warehouse.dimensions import LOOKUP_DIMENSIONS
from tillstar.warehouse.star import StarSchema


def date_key(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def date_member(day: date) -> dict:
    return {
        "date_key": date_key(day),
        "full_date": day,
        "day_num": day.day,
        "month_num": day.month,
        "month_name": calendar.month_name[day.month],
        "calendar_quarter": (day.month + 2) // 3,
        "calendar_year": day.year,
    }


def make_star(spark: SparkSession, order_lines: Iterable[Mapping]) -> StarSchema:
    """Build a star schema containing exactly the given order lines."""
    facts = [dict(row, sales_key=row["row_id"]) for row in order_lines]
    date_columns = ("order_date", "ship_date")
    dates = {fact[column] for fact in facts for column in date_columns}
    tables = {FACT: facts, "dim_date": list(map(date_member, dates))}
    for dimension in LOOKUP_DIMENSIONS:
        members = {}
        for fact in facts:
            natural_key = tuple(fact[name] for name in dimension.natural_key)
            member = members.setdefault(
                natural_key, fact | {dimension.key: len(members) + 1}
            )
            fact[dimension.key] = member[dimension.key]
        tables[dimension.table] = list(members.values())
    for fact in facts:
        fact |= {f"{column}_key": date_key(fact[column]) for column in date_columns}
    return StarSchema(lambda name: frame(spark, name, tables[name]))
