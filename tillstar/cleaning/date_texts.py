"""Parse date string columns into timestamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, isnull, lit, trim, when

from tillstar.functions.columns import named
from tillstar.functions.dates import parse_timestamp, try_parse_timestamp


def parse_dates(
    df: DataFrame,
    columns: Mapping[str, str],
    pattern: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse each source column into its target and count failures per row in ``num_unreadable``.

    See :func:`tillstar.functions.dates.try_parse_timestamp` for the supported formats. An
    unparseable value becomes null or, if ``strict``, fails the job with an error naming the column.
    Blank strings are treated as missing rather than as parse failures.
    """
    source_columns = list(columns)
    timestamps = [
        (
            parse_timestamp(name, pattern)
            if strict
            else try_parse_timestamp(named(name), pattern)
        )
        for name in source_columns
    ]
    parsed = {
        columns[name]: get("_moments", index)
        for index, name in enumerate(source_columns)
    }
    error_flags = (
        when((trim(named(name)) != "") & isnull(parsed[target]), 1).otherwise(0)
        for name, target in columns.items()
    )
    staged_df = df.withColumn("_moments", array(*timestamps))
    return staged_df.withColumns(
        parsed | {"num_unreadable": sum(error_flags, lit(0))}
    ).drop("_moments")
