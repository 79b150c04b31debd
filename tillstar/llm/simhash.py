"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top level of the
index is a Spark table of *cells*: buckets of fingerprints with the same bit pattern under a mask.
Two fingerprints at Hamming distance d match on at least one of any d + 1 disjoint masks, so they
share a cell and no edge is missed. Oversized cells are split recursively on their varying bits.
Tasks then index and search complete cells, emitting one edge per fingerprint instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillstar.functions.columns import named
from tillstar.llm.batches import run_starts, expand_run_lengths
from tillstar.llm.frames import null_safe_key
from tillstar.llm.gray_index import find_components_within_cells, merge_groups
from tillstar.llm.text import let, null_to_empty
from tillstar.operators.components import connected_components
from tillstar.operators.groups import with_group_aggregates
from tillstar.operators.joins import lookup_join
from tillstar.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Maximum fingerprints per index tree, and maximum edges a task contracts at once.
MAX_CELL_SIZE = 32_768
_LINKS_AT_ONCE = 1_000_000

_BITS = 64
_SHINGLE_BATCH_SIZE = 65_535
_LINK_SCHEMA = "fingerprint long, leader long"


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a SimHash as a long, setting the bits set in over half of the XXH64 shingle hashes.

    Shingles are ASCII-lowercased words joined by spaces, and every occurrence counts. A text
    shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, based on its full text.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts are matched like any others, and
    duplicate rows are preserved. Rows with a null id are also matched; ``component_id`` is null
    only if every id in the component is null. Other columns are ignored. Empty input gives no rows.
    """
    fingerprint = simhash(named(text), shingle_words).alias("fingerprint")
    hashed_df = materialize(docs.select(named(doc_id).alias("doc_id"), fingerprint))
    distinct_df = hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = group_fingerprints(distinct_df, max_distance)
    labels = with_group_aggregates(
        grouped, ["root"], spread_by=["fingerprint"], component_id=(F.min, "first")
    )
    labelled = lookup_join(
        hashed_df, labels.drop("root", "first"), ["fingerprint"], ["doc_id"]
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties on id and text are broken arbitrarily.
    """
    key = null_safe_key(isnull(named(doc_id)), named(doc_id), xxhash64(named(text)))
    hashed_df = docs.select(
        key, simhash(named(text), shingle_words).alias("fingerprint")
    )
    min_key = F.min("key").alias("key")
    grouped = group_fingerprints(
        hashed_df.groupBy("fingerprint").agg(min_key), max_distance
    )
    retained_keys = grouped.groupBy("root").agg(min_key)
    keyed_docs = docs.select(key, struct("*").alias("row"))
    # Keep the materialized key on the left. Spark casts the other key, and would otherwise
    # reshuffle the texts for it.
    return retained_keys.join(keyed_docs, "key").dropDuplicates(["key"]).select("row.*")


def group_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Add ``root``, the component's smallest fingerprint, to rows with a unique ``fingerprint``."""
    if max_distance < 0 or max_cell < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of max_cell."
        )
    distinct_df = materialize(distinct_df)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, codes in _iter_complete_cells(batches):
            leaders = find_components_within_cells(
                cells, codes.view(np.uint64), max_distance
            )
            yield _build_edge_batch(codes, leaders.view(np.int64))

    edges = materialize(
        _partition_into_cells(distinct_df, max_distance, max_cell)
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern")
        .mapInArrow(find_edges, _LINK_SCHEMA)
        .distinct()
        .repartitionByRange("leader", "fingerprint")
    )
    # Range partitioning keeps a component's edges close, so local contraction saves iterations.
    num_tasks = max(1, math.ceil(edges.count() / _LINKS_AT_ONCE))
    roots = connected_components(
        edges.coalesce(num_tasks).mapInArrow(_contract_edges, _LINK_SCHEMA)
    )
    joined = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _partition_into_cells(
    distinct_df: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Assign fingerprints to cells of bounded size, returning ``mask, pattern, fingerprint``.

    Every pair within ``max_distance`` shares at least one cell.
    """
    cell_keys = ["mask", "pattern"]
    initial_masks = _split_masks(
        lit(0).cast("long"), lit(-1).cast("long"), max_distance + 1
    )
    to_split = distinct_df.select(
        "fingerprint", _evaluate_to_literal(distinct_df, initial_masks).alias("masks")
    )
    finished = []
    while True:
        members = to_split.select(
            "fingerprint", explode("masks").alias("mask")
        ).withColumn("pattern", col("fingerprint").bitwiseAND(col("mask")))
        varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        masks = _split_masks(col("mask"), col("varying"), max_distance + 1)
        oversized = materialize(
            members.groupBy(*cell_keys)
            .agg(count("*").alias("size"), varying_mask.alias("varying"))
            .filter((col("size") > max_cell) & (bit_count("varying") > max_distance))
            .select(*cell_keys, masks.alias("masks"))
        )
        if oversized.isEmpty():
            cells = reduce(DataFrame.unionByName, finished, members)
            # Different splits can produce the same cell.
            return cells.distinct() if finished else cells
        members = materialize(
            lookup_join(members, oversized, cell_keys, ["fingerprint"], "left")
        )
        finished.append(members.filter(isnull("masks")).drop("masks"))
        to_split = members.dropna(subset="masks")


def _split_masks(mask: Column, varying_mask: Column, num_masks: int) -> Column:
    """Return ``num_masks`` masks, each adding a disjoint subset of ``varying_mask`` to ``mask``."""
    one = lit(1).cast("long")
    all_bits = transform(
        sequence(lit(0), lit(_BITS - 1)), lambda n: call_function("shiftleft", one, n)
    )

    def build_mask(bits: Column, mask_index: int) -> Column:
        assigned_bits = F.filter(bits, lambda _, n: n % num_masks == mask_index)
        return aggregate(assigned_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    varying_bits = F.filter(all_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)
    return let(
        varying_bits,
        lambda bits: array(*(build_mask(bits, i) for i in range(num_masks))),
    )


def _evaluate_to_literal(df: DataFrame, masks: Column) -> Column:
    """Evaluate ``masks`` once and return the result as a literal.

    Spark does not constant-fold expressions with lambdas, and would recompute them for every row.
    """
    return lit(df.sparkSession.range(1).select(masks).first()[0]).cast("array<long>")


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell indices and fingerprints, buffering the trailing cell as it may span batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in ("mask", "pattern", "fingerprint")
        ]
        rows = np.hstack([pending, columns])
        starts = run_starts(rows[0], rows[1])
        yield expand_run_lengths(np.diff(starts))[0], rows[2, : starts[-1]]
        pending = rows[:, starts[-1] :]
    yield np.zeros(pending.shape[1], np.int64), pending[2]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each block of edges with star graphs that have the same connected components."""

    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(block).columns]
        )
        codes, indices = np.unique(nodes, return_inverse=True)
        return _build_edge_batch(
            codes, codes[merge_groups(np.arange(len(codes)), *indices.reshape(2, -1))]
        )

    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= _LINKS_AT_ONCE:
            yield contract_block(block)
            block = []
    if block:
        yield contract_block(block)


def _build_edge_batch(codes: np.ndarray, leaders: np.ndarray) -> pa.RecordBatch:
    not_self_loop = codes != leaders
    return pa.record_batch(
        {"fingerprint": codes[not_self_loop], "leader": leaders[not_self_loop]}
    )
