"""Normalize file headers into column names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

UNNAMED_PREFIX = "Unnamed: "


def make_unique_names(headers: Sequence[str | None]) -> list[str]:
    """Return unique names: ``Unnamed: 3`` for a blank fourth header, ``Sales.1`` if duplicated."""
    names: dict[str, str] = {}
    for index, header in enumerate(headers):
        name = base_name = header or f"{UNNAMED_PREFIX}{index}"
        suffix = 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names[name.lower()] = name
    return list(names.values())


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename columns to snake_case for the analyses, e.g. ``Sub-Category`` to ``sub_category``."""
    return df.toDF(*(re.sub(r"\W+", "_", name.lower()) for name in df.columns))
