"""Cap or remove outliers using Tukey's fences, ``factor`` times the IQR beyond the quartiles.

Columns absent from the DataFrame are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillstar.cleaning.missing import nan_to_null
from tillstar.functions.columns import explode_records, named
from tillstar.operators.quantiles import (
    ColumnQuantiles,
    TrimmedQuantileTable,
    approx_quantiles,
    exact_quantiles,
)
from tillstar.schema import BIGINT, DOUBLE, INT, struct_of
from tillstar.session import create_small_dataframe

IQR_FACTOR = 1.5
QUARTILES = (0.25, 0.75)

# Fences are computed in floating point, so a value this close to one is treated as equal to it.
FENCE_TOLERANCE = 1e-9


class Fences(NamedTuple):
    """A column's outlier bounds. Both are ``None`` if it has no non-null values."""

    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, q1: float, q3: float, factor: float) -> Fences:
        return cls(q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))

    @classmethod
    def of(cls, quantiles: ColumnQuantiles, factor: float) -> Fences:
        if not quantiles.count:
            return cls()
        return cls.around(*(quantiles.at[p].value for p in QUARTILES), factor)

    def clip(self, value: Column) -> Column:
        """Clip ``value`` to the fences, preserving nulls."""
        lower, upper = (lit(bound).cast("double") for bound in self)
        return when(value < lower, lower).when(value > upper, upper).otherwise(value)

    def tolerated(self) -> tuple[float, float]:
        """Return the fences widened by ``FENCE_TOLERANCE``, or an empty range if undefined."""
        if self.lower is None:
            return math.inf, -math.inf
        return self.lower - FENCE_TOLERANCE, self.upper + FENCE_TOLERANCE


class OutlierResult(NamedTuple):
    """The rows after outlier treatment, and a report of what was capped or removed."""

    rows: DataFrame
    report: DataFrame


def iqr_fences(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> dict[str, Fences]:
    """Compute each column's fences from exact quartiles. All columns share the same scans."""
    quartiles_by_column = exact_quantiles(
        df, dict.fromkeys(_existing_columns(df, columns), QUARTILES)
    )
    return {
        name: Fences.of(quartiles, factor)
        for name, quartiles in quartiles_by_column.items()
    }


def clip_to_fences(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip each column to its fences."""
    return nan_to_null(df).withColumns(
        {name: f.clip(named(name)) for name, f in fences.items()}
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Clip each column to its own IQR fences. Every row is kept."""
    return clip_to_fences(df, iqr_fences(df, columns, factor))


def remove_outliers(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Filter out rows outside the IQR fences, one column at a time.

    Order matters: each column's quartiles are computed after filtering on the preceding columns.
    Rows with a missing value in any of these columns are also dropped.
    """
    filtered_df = nan_to_null(df)
    for name in _existing_columns(df, columns):
        filtered_df = filtered_df.filter(
            named(name).between(
                *iqr_fences(filtered_df, [name], factor)[name].tolerated()
            )
        )
    return filtered_df


def treat_outliers(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_FACTOR,
    method: str = "cap",
) -> DataFrame:
    """Cap or remove outliers, for callers that read ``method`` from configuration."""
    methods = {"cap": cap_outliers, "remove": remove_outliers}
    if method not in methods:
        raise ValueError(
            f"Unknown outlier method {method!r}; choose from {sorted(methods)}."
        )
    return methods[method](df, columns, factor)


def remove_until_stable(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> OutlierResult:
    """Repeat :func:`remove_outliers` until no more rows are removed, and report each iteration.

    An iteration reads only the tails it removes and the values around the quartiles. The result
    always reduces to one range predicate per column, so the input is filtered only once.
    """
    columns = _existing_columns(df, columns)
    if not columns:
        raise ValueError("The table has none of the columns to trim.")
    input_df = nan_to_null(df)
    quantile_table = TrimmedQuantileTable(input_df, columns)
    report_rows = []
    count_before, count_after = None, input_df.count()
    while count_before != count_after:
        applied_bounds = []
        for name in columns:
            fences = Fences.of(quantile_table.quantiles(name, QUARTILES), factor)
            quantile_table.keep(name, *fences.tolerated())
            applied_bounds += fences
        # Nulls have been filtered out by now, so any column's value count equals the row count.
        count_before = count_after
        count_after = quantile_table.count(columns[0])
        report_rows.append(
            (len(report_rows) + 1, count_before, count_after, *applied_bounds)
        )

    fence_columns = {
        f"{name}_{side}": DOUBLE for name in columns for side in Fences._fields
    }
    schema = struct_of(
        round_no=INT, rows_before=BIGINT, rows_after=BIGINT, **fence_columns
    )
    return OutlierResult(
        input_df.filter(quantile_table.is_kept()),
        create_small_dataframe(df.sparkSession, report_rows, schema),
    )


def cap_approximately(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_FACTOR,
    accuracy: int = 10_000,
) -> OutlierResult:
    """Cap outliers using quartiles estimated in one scan, and report fences and clipped counts.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    columns = _existing_columns(df, columns)
    if not columns:
        raise ValueError("The table has none of the columns to cap.")
    input_df = nan_to_null(df)
    unpivot_expr = explode_records(
        {"group": name, "value": named(name).cast("double")} for name in columns
    )
    quartiles_df = approx_quantiles(input_df.select(unpivot_expr), QUARTILES, accuracy)
    quartiles_by_column = dict(quartiles_df.select("group", "quantiles").collect())
    fences, column_stats = {}, []
    for name in columns:
        quartiles = quartiles_by_column.get(name)
        fences[name] = Fences.around(*quartiles, factor) if quartiles else Fences()
        q1, q3, lower, upper = (
            lit(value).cast("double")
            for value in (*(quartiles or (None, None)), *fences[name])
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count(named(name)).alias("value_count"),
                q1.alias("q1"),
                q3.alias("q3"),
                lower.alias("lower_fence"),
                upper.alias("upper_fence"),
                count_if(named(name) < lower).alias("num_raised"),
                count_if(named(name) > upper).alias("num_lowered"),
            )
        )
    report_df = input_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )
    return OutlierResult(clip_to_fences(df, fences), report_df)


def capping_effect(
    df: DataFrame, group_by: str, columns: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Report clipped counts and totals before and after capping, per group and column."""

    def build_record(name: str, fences: Fences) -> dict[str, Column | str]:
        value = named(name).cast("double")
        lower, upper = fences.tolerated()
        return {
            "measure": name,
            "raw": value,
            "capped": fences.clip(value),
            "raised": value < lower,
            "lowered": value > upper,
        }

    records = [build_record(*item) for item in iqr_fences(df, columns, factor).items()]
    return (
        nan_to_null(df)
        .select(named(group_by), explode_records(records))
        .groupBy(named(group_by), "measure")
        .agg(
            count("raw").alias("num_values"),
            count_if("raised").alias("num_raised"),
            count_if("lowered").alias("num_lowered"),
            zeroifnull(F.sum("raw")).alias("raw_total"),
            zeroifnull(F.sum("capped")).alias("capped_total"),
        )
    )


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in df.columns]
