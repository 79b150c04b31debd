"""Join helpers with size-checked broadcasts and hot-key salting for skewed shuffle joins."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.functions.columns import named
from tillstar.session import get_shuffle_partitions

# Size limit for explicit broadcasts, based on the in-memory size of the rows in a hash table.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 100.
HOT_KEY_THRESHOLD = 0.01

_HOT_KEY_SAMPLE_FRACTION = 0.02
_COUNTERS_PER_HOT_KEY = 4
_SALTS_PER_PARTITION = 8
_OVERHEAD_PER_VALUE = 16

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


class KeyProfile:
    """Join key statistics for a batch, collected in one scan and shared across joins.

    The scan runs on first use and shuffles only sketches. Pass the profile to
    :func:`prefilter_by_keys` for ``rows`` or any subset of them. The scan also caches hot keys for
    :func:`lookup_join` with ``keys_like=rows``. The rows must not change while the profile is in use.
    """

    def __init__(self, rows: DataFrame, key_sets: Iterable[Sequence[str]]) -> None:
        self.rows = rows
        self.key_sets = [tuple(keys) for keys in key_sets]
        self._extents: dict[tuple[str, ...], Row] = {}
        self._lock = Lock()

    def extent(self, keys: Sequence[str]) -> Row:
        """Return an upper size estimate in bytes for the distinct ``keys``, and their exact ranges."""
        self.scan()
        return self._extents[tuple(keys)]

    def scan(self) -> None:
        """Collect the statistics if they are not already cached. Thread-safe."""
        with self._lock:
            if self._extents:
                return
            sketches = [
                struct(_key_size_stats(keys), _hot_key_hashes_agg(keys))
                for keys in self.key_sets
            ]
            stats = self.rows.agg(*sketches).first()
            for keys, (extent, hot_key_hashes) in zip(
                self.key_sets, stats, strict=True
            ):
                self._extents[keys] = extent
                _hot_key_cache.setdefault(self.rows, {})[keys] = hot_key_hashes


def find_hot_keys(rows: DataFrame, key_sets: Iterable[Sequence[str]]) -> None:
    """Sample ``rows`` once and cache hot keys for :func:`lookup_join` with ``keys_like=rows``."""
    cache = _hot_key_cache.setdefault(rows, {})
    if missing := [keys for keys in map(tuple, key_sets) if keys not in cache]:
        hashes = (
            rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .agg(*map(_hot_key_hashes_agg, missing))
            .first()
        )
        cache.update(zip(missing, hashes, strict=True))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with unique keys.

    A small lookup table is left for Spark to auto-broadcast. Otherwise, rows with hot keys are
    salted by a hash of ``spread_by`` and the matching lookup rows are replicated for each salt.
    Hot key detection affects only partition balance, never the result. If ``rows`` is expensive
    to compute, pass a plain scan with the same hot keys as ``keys_like``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    is_hot = xxhash64(*keys).isin(
        _get_hot_key_hashes(rows if keys_like is None else keys_like, keys)
    )
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    row_salt = when(is_hot, pmod(F.hash(*spread_by), lit(num_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = rows.withColumn("_salt", row_salt)
    replicated = lookup_df.withColumn("_salt", all_salts)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Filter a large ``target`` table to the rows that could match ``batch`` in a join.

    The size and range of the batch's distinct keys are computed first. The range is pushed down
    to the scan for file skipping. If the keys are also small enough, a broadcast semi-join filters
    ``target`` so that a small batch never causes a shuffle of the whole table.

    Pass a ``profile`` of these keys, over rows that include the batch, to reuse its statistics.
    """
    if is_broadcastable(target):
        return target
    batch_keys = batch.select(*keys).distinct()
    if profile and tuple(keys) in profile.key_sets:
        size_bytes, *ranges = profile.extent(keys)
    else:
        size_bytes, *ranges = batch_keys.agg(
            _bytes_in_memory(batch_keys), *map(_key_bounds, keys)
        ).first()
    in_range = target
    for (key, key_type), key_range in zip(batch_keys.dtypes, ranges, strict=True):
        low, high = (lit(bound).cast(key_type) for bound in key_range)
        in_range = in_range.filter(col(key).between(low, high))
    if size_bytes > min(MAX_BROADCAST_BYTES, estimate_size_bytes(target)):
        return in_range
    return in_range.join(broadcast(batch_keys), list(keys), "left_semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits, to avoid shuffling the larger side."""
    size_bytes = df.agg(_bytes_in_memory(df)).first()[0]
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df`` based on file size. Runs no Spark job."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** ("", *"kmgtp").index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a huge value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hot key hashes, cached so that joins on the same DataFrame share one scan."""
    cache = _hot_key_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        sample = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).select(
            xxhash64(*keys).alias("key")
        )
        cache[tuple(keys)] = sample.freqItems(["key"], HOT_KEY_THRESHOLD).first()[0]
    return cache[tuple(keys)]


def _hot_key_hashes_agg(keys: Sequence[str]) -> Column:
    """Build an aggregate of the hot key hashes that can share a scan with other aggregates."""
    max_hot_keys = round(1 / HOT_KEY_THRESHOLD)
    top_k_args = lit(max_hot_keys), lit(max_hot_keys * _COUNTERS_PER_HOT_KEY)
    top_keys = call_function("approx_top_k", xxhash64(*keys), *top_k_args)
    return F.filter(
        top_keys, lambda key: key["count"] >= HOT_KEY_THRESHOLD * count("*")
    )["item"]


def _key_size_stats(keys: Sequence[str]) -> Column:
    """Build an aggregate of the estimated size of the distinct keys and each column's bounds.

    The size is bounded by both the total over all rows and the distinct count times the widest key.
    """
    width = _row_bytes(keys)
    num_distinct = hll_sketch_estimate(hll_sketch_agg(xxhash64(*keys)))
    size_bytes = zeroifnull(least(F.sum(width), num_distinct * F.max(width)))
    return struct(size_bytes, *map(_key_bounds, keys))


def _key_bounds(key: str) -> Column:
    return array(F.min(key), F.max(key)).cast("array<string>")


def _bytes_in_memory(df: DataFrame) -> Column:
    return zeroifnull(F.sum(_row_bytes(df.columns)))


def _row_bytes(columns: Sequence[str]) -> Column:
    lengths = (zeroifnull(octet_length(named(name).cast("string"))) for name in columns)
    return sum(length + _OVERHEAD_PER_VALUE for length in lengths)
