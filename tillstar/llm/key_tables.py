"""Count keys extracted from texts, such as words or byte n-grams, and sum their values per text.

A key table grows with the corpus, so it is never broadcast in full, and texts are too expensive to
shuffle. A bounded number of the most frequent keys are broadcast, resolving nearly all occurrences
map-side. The remaining keys go through a join that has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillstar.llm.batches import lengths_to_offsets, text_slices
from tillstar.schema import BIGINT, DOUBLE, struct_of
from tillstar.storage import materialize

# Yields all keys of the given texts in order, as chunks of (key count per text, keys).
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]

# These limits on key count and key size cap each table's broadcast at 30 MB.
MAX_BROADCAST_KEYS = 400_000
_MAX_BROADCAST_KEY_BYTES = 64

_MAX_BUFFERED_COUNTS = 500_000
_STEPS_PER_DOUBLING = 8


class KeyTable(NamedTuple):
    """A key extractor and its lookup table of ``key, occurrences, value``. Values may be null."""

    extract: KeyExtractor
    rows: DataFrame


def count_keys(
    texts: DataFrame, extract: KeyExtractor, key_type: DataType
) -> DataFrame:
    """Count each ``key`` in ``text``, overall (``occurrences``) and where ``trains`` (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in _count_keys_per_slice(batches, extract):
            buffer.append(counts)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer)
                buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    schema = struct_of(key=key_type, occurrences=BIGINT, count=BIGINT)
    partial_counts = texts.select("text", "trains").mapInArrow(count_partition, schema)
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in schema.names[1:])
    )


def sum_values(
    texts: DataFrame,
    tables: Mapping[str, KeyTable],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace ``text`` with one struct of aggregates per table.

    Each struct holds the key count (``keys``), the count of keys with a value (``found``) and the
    sum of those values (``total``).
    """
    sc = texts.sparkSession.sparkContext
    broadcast_lookups = [
        (table.extract, sc.broadcast(_most_frequent(table.rows, max_broadcast_keys)))
        for table in tables.values()
    ]
    passthrough_fields = [field for field in texts.schema if field.name != "text"]
    schema = StructType(
        [
            *passthrough_fields,
            *(_partial_sums_field(name, table) for name, table in tables.items()),
        ]
    )
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = schema.names

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                sums = [
                    _sum_known_keys(batch["text"][row_slice], extract, lookup.value)
                    for extract, lookup in broadcast_lookups
                ]
                yield pa.record_batch(
                    [*batch[row_slice].select(passthrough_cols).columns, *sums],
                    output_cols,
                )

    # Generated row IDs are only stable once materialized.
    with_row_ids = texts.mapInArrow(sum_partition, schema).withColumn(
        "_row", monotonically_increasing_id()
    )
    partial_sums = materialize(with_row_ids)
    result = partial_sums.withColumns(
        {name: col(name).dropFields("rest") for name in tables}
    )
    for name, table in tables.items():
        remaining_sums = (
            partial_sums.select("_row", explode(f"{name}.rest").alias("key"))
            .join(table.rows.dropna(subset="value"), "key")
            .groupBy("_row")
            .agg(count("*").alias("_found"), F.sum("value").alias("_total"))
        )
        sums = struct(
            col(f"{name}.keys"),
            (col(f"{name}.found") + zeroifnull("_found")).alias("found"),
            (col(f"{name}.total") + zeroifnull("_total")).alias("total"),
        )
        result = (
            result.join(remaining_sums, "_row", "left")
            .withColumn(name, sums)
            .drop("_found", "_total")
        )
    return result.drop("_row")


def _count_keys_per_slice(
    batches: Iterator[pa.RecordBatch], extract: KeyExtractor
) -> Iterator[pa.Table]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            is_training = batch["trains"][row_slice].to_numpy(zero_copy_only=False)
            for sizes, keys in extract(batch["text"][row_slice]):
                encoded = keys.dictionary_encode()
                codes, n_distinct = encoded.indices.to_numpy(), len(encoded.dictionary)
                training_codes = codes[np.repeat(is_training, sizes)]
                counts = (
                    np.bincount(subset, minlength=n_distinct)
                    for subset in (codes, training_codes)
                )
                yield pa.table(
                    [encoded.dictionary, *counts], ["key", "occurrences", "count"]
                )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = groups.aggregate([("occurrences", "sum"), ("count", "sum")])
    return sums.rename_columns(counts[0].column_names).to_batches()


def _partial_sums_field(name: str, table: KeyTable) -> StructField:
    key_array_type = ArrayType(table.rows.schema["key"].dataType)
    return StructField(
        name, struct_of(keys=BIGINT, found=BIGINT, total=DOUBLE, rest=key_array_type)
    )


def _most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent keys that are short enough to broadcast.

    The cutoff comes from a frequency histogram, which avoids sorting the keys.
    """
    short_keys = df.filter(
        octet_length(col("key").cast("string")) <= _MAX_BROADCAST_KEY_BYTES
    )
    bucket_expr = floor(_STEPS_PER_DOUBLING * log2("occurrences"))
    cutoff, cumulative_keys = -1, 0
    for bucket, n_keys in sorted(
        short_keys.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        cumulative_keys += n_keys
        if cumulative_keys > limit:
            cutoff = bucket
            break
    return (
        short_keys.filter(bucket_expr > cutoff)
        .select("key", "value")
        .toArrow()
        .combine_chunks()
    )


def _sum_known_keys(
    texts: pa.Array, extract: KeyExtractor, lookup: pa.Table
) -> pa.StructArray:
    """Return each text's partial sums over the keys in ``lookup``, plus its unmatched keys."""
    n_keys, n_found, n_unmatched = np.zeros((3, len(texts)), np.int64)
    total, unmatched_chunks = np.zeros(len(texts)), []
    for sizes, keys in extract(texts):
        encoded = keys.dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_matched, values = _look_up(encoded.dictionary, lookup)
        is_unmatched = ~is_matched[codes]
        n_keys += sizes
        n_found += _sum_runs(~np.isnan(values)[codes], sizes)
        total += _sum_runs(np.nan_to_num(values)[codes], sizes)
        n_unmatched += _sum_runs(is_unmatched, sizes)
        unmatched_chunks.append(keys.filter(is_unmatched))
    unmatched_keys = pa.ListArray.from_arrays(
        lengths_to_offsets(n_unmatched), pa.concat_arrays(unmatched_chunks)
    )
    fields = {"keys": n_keys, "found": n_found, "total": total, "rest": unmatched_keys}
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _look_up(
    distinct_keys: pa.Array, lookup: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a match mask and each key's value or NaN. Only the smaller side is hashed."""
    indices = pc.index_in(lookup["key"], distinct_keys)
    hits = indices.drop_null().to_numpy()
    is_matched = np.zeros(len(distinct_keys), bool)
    values = np.full(len(distinct_keys), np.nan)
    is_matched[hits], values[hits] = (
        True,
        lookup["value"].filter(indices.is_valid()).to_numpy(),
    )
    return is_matched, values


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` with the given sizes. Runs may be empty."""
    nonempty_sums = np.add.reduceat(values, lengths_to_offsets(sizes[sizes > 0])[:-1])
    sums = np.zeros(len(sizes), nonempty_sums.dtype)
    sums[sizes > 0] = nonempty_sums
    return sums
