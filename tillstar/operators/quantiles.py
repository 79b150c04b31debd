"""Distributed exact quantiles that never collect a column's values on a single node.

Spark's ``percentile`` holds every distinct value of a group in one task, and
``percentile_approx`` neither interpolates nor is exact. Here a quantile ``p`` of ``n`` values is
interpolated linearly at the zero-based sorted position ``p * (n - 1)``. Nulls and NaN are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    posexplode,
    signum,
    split,
    when,
)

from tillstar.functions.columns import all_of, any_of, named
from tillstar.operators.groups import sketch_salt
from tillstar.operators.ordering import with_running_totals
from tillstar.session import map_concurrently
from tillstar.storage import materialize

# The logarithm of a finite double lies within +-746, so the initial histogram has at most
# 4 * 746 * 64 buckets, and about a thousand for monetary amounts.
_LOG_LIMIT = 746
_BUCKETS_PER_LOG_UNIT = 64
_REFINEMENT_BUCKETS = 32_768
# Bucket IDs reserved per value range, since all ranges in a scan share one ID space.
_STRETCH = 200_000


@dataclass(frozen=True)
class Quantile:
    """The two adjacent values around a quantile and the interpolation fraction between them."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        if self.below == self.above:
            return self.below
        return self.below + (self.above - self.below) * self.fraction

    def clipped(self, lower: float, upper: float) -> Quantile:
        """Return this quantile for the clipped column; clipping preserves sort order."""
        below, above = (
            min(max(value, lower), upper) for value in (self.below, self.above)
        )
        return Quantile(below, above, self.fraction)


@dataclass(frozen=True)
class _ValueRange:
    """An optionally bounded range of one column's values, and the number of rows below it."""

    column: str
    bounds: tuple[float, float] | None = None
    rows_below: int = 0

    def holds(self, value: Column) -> Column:
        return value.between(*(self.bounds or (-math.inf, math.inf)))

    def bucket(self, value: Column) -> Column:
        """Return a bucket ID that is monotonically non-decreasing in ``value``."""
        low, high = self.bounds or (-math.inf, math.inf)
        if 0 < high - low < math.inf:
            return floor((value - low) / (high - low) * _REFINEMENT_BUCKETS)
        magnitude = least(log(F.abs(value)), lit(_LOG_LIMIT)) + _LOG_LIMIT
        return floor(signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT)

    def bucket_of(self, histogram: pd.DataFrame, rank: int) -> tuple[_ValueRange, int]:
        """Return the bucket containing a zero-based rank, and the last rank in that bucket."""
        cumulative_counts = self.rows_below + histogram["rows"].cumsum().to_numpy()
        index = cumulative_counts.searchsorted(rank, side="right")
        bounds = float(histogram["low"].iat[index]), float(histogram["high"].iat[index])
        first_rank = int(cumulative_counts[index] - histogram["rows"].iat[index])
        return (
            _ValueRange(self.column, bounds, first_rank),
            int(cumulative_counts[index]) - 1,
        )

    def locate(self, histogram: pd.DataFrame, rank: int) -> float | _ValueRange:
        """Return the value at ``rank`` if the histogram determines it, or else a narrower range."""
        bucket, last_rank = self.bucket_of(histogram, rank)
        low, high = bucket.bounds
        if low == high or rank == bucket.rows_below:
            return low
        return high if rank == last_rank else bucket


@dataclass(frozen=True)
class ColumnQuantiles:
    """A column's value count and its quantiles by probability (empty if there are no values)."""

    count: int
    at: Mapping[float, Quantile]


def exact_quantiles(
    df: DataFrame,
    requested: Mapping[str, Sequence[float]],
    weight: str | None = None,
    within: Mapping[str, tuple[float, float]] | None = None,
) -> dict[str, ColumnQuantiles]:
    """Compute exact quantiles of several columns by iterative histogram refinement.

    The first scan bins all columns into logarithmic buckets. Each further scan subdivides only the
    buckets containing a requested rank, until the rank is at a bucket boundary or the bucket holds
    a single value. Monetary amounts take two scans and no column takes more than six. The data is
    never sorted. Only bucket counts are shuffled, and their number is independent of the row count.

    ``weight`` names a column of frequency weights. ``within`` restricts columns to known value
    ranges, which skips the logarithmic scan.
    """
    if any(
        not 0 <= p <= 1 for probabilities in requested.values() for p in probabilities
    ):
        raise ValueError("Quantile probabilities must lie between 0 and 1.")
    ranges = {
        column: _ValueRange(column, (within or {}).get(column)) for column in requested
    }
    histograms = _histograms(df, list(ranges.values()), weight)
    counts = {
        column: int(histograms[value_range]["rows"].sum())
        for column, value_range in ranges.items()
    }
    positions = {
        column: {
            p: _to_decimal(p) * (counts[column] - 1)
            for p in requested[column]
            if counts[column]
        }
        for column in requested
    }
    rank_values: dict[tuple[str, int], float | _ValueRange] = {
        (column, rank): ranges[column]
        for column in requested
        for position in positions[column].values()
        for rank in (math.floor(position), math.ceil(position))
    }
    _refine_ranges(df, rank_values, histograms, weight)

    def build_quantile(column: str, position: Decimal) -> Quantile:
        below = rank_values[column, math.floor(position)]
        above = rank_values[column, math.ceil(position)]
        return Quantile(below, above, float(position - math.floor(position)))

    return {
        column: ColumnQuantiles(
            counts[column],
            {p: build_quantile(column, pos) for p, pos in positions[column].items()},
        )
        for column in requested
    }


class TrimmedQuantileTable:
    """Exact quantiles of a table whose tails are trimmed repeatedly.

    Distinct value combinations and their counts are materialized once per column, sorted by that
    column, and binned into one histogram per column. Parquet statistics then limit each trim to
    reading the removed tails, which are subtracted from the histograms, and each quantile lookup
    to reading its own bucket.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        names = list(dict.fromkeys(columns))
        double_cols = (named(name).cast("double").alias(name) for name in names)
        value_counts = materialize(
            df.groupBy(*double_cols).agg(F.count("*").alias("_rows"))
        )
        sorted_copies = map_concurrently(
            df.sparkSession,
            lambda name: materialize(value_counts.orderBy(named(name))),
            names,
        )
        self._ordered_by = dict(zip(names, sorted_copies, strict=True))
        self._histograms = _histograms(
            value_counts, list(map(_ValueRange, names)), "_rows"
        )
        self._ranges: dict[str, tuple[float, float]] = {}

    def is_kept(self) -> Column:
        """Return a predicate matching the original rows that are within all trim bounds."""
        return all_of(
            named(name).between(*bounds) for name, bounds in self._ranges.items()
        )

    def keep(self, column: str, low: float, high: float) -> None:
        """Remove rows where ``column`` is missing or outside ``[low, high]``."""
        current_low, current_high = self._ranges.get(column, (low, high))
        new_bounds = (max(low, current_low), min(high, current_high))
        value = named(column)
        if new_bounds == self._ranges.get(column):
            return
        is_trimmed = (value < low) | (value > high) | value.isNull()
        removed = self._ordered_by[column].where(self.is_kept() & is_trimmed)
        for value_range, removed_histogram in _histograms(
            removed, list(self._histograms), "_rows"
        ).items():
            histogram = self._histograms[value_range]
            removed_counts = removed_histogram.set_index("bucket")["rows"].reindex(
                histogram["bucket"], fill_value=0
            )
            self._histograms[value_range] = histogram.assign(
                rows=histogram["rows"] - removed_counts.to_numpy()
            )
        self._ranges[column] = new_bounds

    def count(self, column: str) -> int:
        """Return the number of values remaining in ``column``."""
        return int(self._histograms[_ValueRange(column)]["rows"].sum())

    def quantiles(self, column: str, probabilities: Sequence[float]) -> ColumnQuantiles:
        """Compute quantiles of the values remaining in ``column``."""
        histogram = self._histograms[_ValueRange(column)]
        count = self.count(column)
        positions = {p: _to_decimal(p) * (count - 1) for p in probabilities if count}
        ranks = {p: (math.floor(pos), math.ceil(pos)) for p, pos in positions.items()}
        # A bucket's min and max may have been trimmed, so resolve every rank from the data.
        rank_values: dict[tuple[str, int], float | _ValueRange] = {
            (column, rank): _ValueRange(column).bucket_of(histogram, rank)[0]
            for pair in ranks.values()
            for rank in pair
        }
        ranges = list(dict.fromkeys(rank_values.values()))
        in_buckets = any_of(value_range.holds(named(column)) for value_range in ranges)
        rows = self._ordered_by[column].where(self.is_kept() & in_buckets)
        _refine_ranges(rows, rank_values, _histograms(rows, ranges, "_rows"), "_rows")
        quantiles = {
            p: Quantile(
                rank_values[column, below],
                rank_values[column, above],
                float(positions[p] - below),
            )
            for p, (below, above) in ranks.items()
        }
        return ColumnQuantiles(count, quantiles)


def approx_quantiles(
    df: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Compute exact ``count, min, max`` and approximate ``quantiles`` of ``value`` per ``group``.

    The relative rank error is at most ``1 / accuracy``. The table is scanned once, using its input
    splits. Sketches are merged per salt and evaluated at evenly spaced ranks. These points are
    then merged per group, weighted by each salt's row count. Each stage uses half of the error
    budget.
    """
    ranks_csv = ",".join(str((step + 0.5) / accuracy) for step in range(accuracy))
    ranks = split(lit(ranks_csv), ",").cast("array<double>")
    min_max_aggs = F.min("min").alias("min"), F.max("max").alias("max")
    return (
        df.dropna()
        .withColumn("salt", sketch_salt(df))
        .groupBy("group", "salt")
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            percentile_approx("value", ranks, 2 * accuracy).alias("points"),
        )
        .select("group", "rows", "min", "max", posexplode("points"))
        .groupBy("group")
        .agg(
            F.sum(when(col("pos") == 0, col("rows"))).alias("count"),
            *min_max_aggs,
            percentile("col", list(probabilities), col("rows")).alias("quantiles"),
        )
    )


def value_distribution(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct values with ``rows``, ``running_rows`` and ``overall_rows``.

    This is the basis for exact statistics over any number of groups of any size. Rows with a
    missing group key or value are dropped.
    """
    counts = (
        df.select(*groups, named(column).cast("double").alias("value"))
        .dropna()
        .groupBy(*groups, "value")
        .agg(F.count("*").alias("rows"))
    )
    return with_running_totals(counts, col("value"), ["rows"], groups)


def grouped_quantiles(
    distribution: DataFrame, groups: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Aggregate a :func:`value_distribution` to a row per group and a column per named quantile."""

    def value_at(rank: Column) -> Column:
        return F.min(when(col("running_rows") > rank, col("value")))

    def interpolate_quantile(p: float) -> Column:
        position = lit(_to_decimal(p)) * (col("overall_rows") - 1)
        below = value_at(floor(position))
        above = value_at(ceil(position))
        return below + (above - below) * F.max(
            (position - floor(position)).cast("double")
        )

    return distribution.groupBy(*groups).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def _to_decimal(probability: float) -> Decimal:
    """Convert to Decimal to avoid floating-point error, so that 0.33 * 100 is exactly 33."""
    return Decimal(str(probability))


def _refine_ranges(
    df: DataFrame,
    rank_values: dict[tuple[str, int], float | _ValueRange],
    histograms: Mapping[_ValueRange, pd.DataFrame],
    weight: str | None,
) -> None:
    """Refine ``rank_values`` in place until each (column, rank) maps to an exact value."""
    while histograms:
        for (column, rank), entry in rank_values.items():
            if isinstance(entry, _ValueRange):
                rank_values[column, rank] = entry.locate(histograms[entry], rank)
        unresolved = dict.fromkeys(
            entry for entry in rank_values.values() if isinstance(entry, _ValueRange)
        )
        histograms = _histograms(df, list(unresolved), weight)


def _histograms(
    df: DataFrame, ranges: Sequence[_ValueRange], weight: str | None
) -> dict[_ValueRange, pd.DataFrame]:
    """Build a sorted histogram per range in one scan, with each bucket's row count, min and max."""
    if not ranges:
        return {}
    columns = list(dict.fromkeys(value_range.column for value_range in ranges))
    values = df.select(
        (named(weight) if weight else lit(1)).alias("rows"),
        posexplode(array(*(named(name).cast("double") for name in columns))),
    )
    value = col("col")
    # A column's ranges do not overlap, so each gets its own block of the shared bucket ID space.
    bucket_exprs = [
        when(
            (col("pos") == columns.index(value_range.column))
            & value_range.holds(value),
            value_range.bucket(value) + (index * _STRETCH + _STRETCH // 2),
        )
        for index, value_range in enumerate(ranges)
    ]
    buckets = (
        values.groupBy(coalesce(*bucket_exprs, lit(-1)).alias("bucket"))
        .agg(
            F.sum("rows").alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    range_index = buckets["bucket"] // _STRETCH
    return {
        value_range: buckets[range_index == index]
        for index, value_range in enumerate(ranges)
    }
