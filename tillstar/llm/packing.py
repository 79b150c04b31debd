"""Best-fit packing of document pieces into training sequences, using a grouping genetic algorithm.

Pieces are hash-partitioned into shards of a few thousand, each representative of the overall length
distribution. Sharding adds less than one sequence per shard. Several islands evolve packings of
each shard in parallel. Between epochs, a shuffle migrates each island's best packing to the next
island in its ring. The search uses only lengths; token ids are joined to the assignments later.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tillstar.functions.columns import named
from tillstar.llm.genetic import Island
from tillstar.schema import BIGINT, DOUBLE, INT, struct_of
from tillstar.session import get_shuffle_partitions
from tillstar.storage import materialize

_PACKING_SCHEMA = struct_of(
    shard=BIGINT,
    island=INT,
    lengths=ArrayType(INT),
    packing=ArrayType(INT),
    bins=INT,
    evenness=DOUBLE,
)
_ADDED_COLUMNS = ("copy", "sequence_id", "offset")
_COPIES_PER_ROW = 65_536


class SearchConfig(NamedTuple):
    """Genetic search settings. An island stops early once no packing can use fewer sequences."""

    pieces_per_shard: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 20
    seed: int = 0


DEFAULT_SEARCH_CONFIG = SearchConfig()


def pack(
    pieces: DataFrame,
    capacity: int,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
    length: str = "length",
) -> DataFrame:
    """Bin-pack pieces into sequences, adding a ``sequence_id`` and a contiguous ``offset`` to each.

    Exact duplicate rows are all packed and distinguished by a zero-based ``copy`` index. For
    deterministic output, pieces of equal length are ordered by their other columns, which may
    contain nulls but not maps. A null length is treated as 0, and a length outside 0 to
    ``capacity`` raises ``ValueError``. Empty input returns no rows. Existing ``copy``,
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    if min(capacity, config.islands, config.epochs) < 1 or config.population < 2:
        raise ValueError(
            "Packing needs a capacity, an island, an epoch and two parents."
        )
    input_cols = [
        named(name) for name in pieces.columns if name.lower() not in _ADDED_COLUMNS
    ]
    size = zeroifnull(named(length)).alias("size")
    items = materialize(
        _number_duplicates(pieces.select(struct(*input_cols).alias("row"), size))
    )
    is_valid_size = col("size").between(0, capacity)
    count, invalid_count = items.agg(F.count("*"), count_if(~is_valid_size)).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {capacity}."
        )
    num_shards = max(1, math.ceil(count / config.pieces_per_shard))
    items = items.withColumn("shard", pmod(xxhash64("row", "copy"), lit(num_shards)))
    slot = (
        row_number().over(Window.partitionBy("shard").orderBy("size", "row", "copy"))
        - 1
    )
    offset_window = Window.partitionBy("shard", "bin").orderBy(desc("slot"))
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        items.withColumn("slot", slot)
        .join(_best_packings(items, num_shards, capacity, config), "shard")
        .withColumn("bin", col("packing")[col("slot")])
        .select(
            "row.*",
            "copy",
            (col("bin").cast("long") * num_shards + col("shard")).alias("sequence_id"),
            zeroifnull(F.sum("size").over(offset_window)).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id, doc_ids, offsets, ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", "parts.doc_id", "parts.offset", token_ids)
        .toDF("sequence_id", "doc_ids", "offsets", "ids")
    )


def _number_duplicates(items: DataFrame) -> DataFrame:
    """Assign a ``copy`` index to duplicate rows by counting and then exploding them.

    Unlike a window function, this avoids shuffling every duplicate to one partition.
    """
    last_copy = col("count") - 1
    chunk_start = col("first")
    chunk_end = least(chunk_start + _COPIES_PER_ROW - 1, last_copy)
    return (
        items.groupBy("row", "size")
        .count()
        .withColumn("first", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_ROW))))
        .withColumn("copy", explode(sequence(chunk_start, chunk_end)))
        .drop("count", "first")
    )


def _best_packings(
    items: DataFrame, num_shards: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the best ``packing`` per ``shard``, listing each item's bin in order of item size."""
    schema = to_arrow_schema(_PACKING_SCHEMA)
    # Islands are small but compute-heavy, so AQE must not coalesce their partitions by size.
    num_partitions = min(
        num_shards * config.islands, get_shuffle_partitions(items.sparkSession)
    )

    def run_epoch(packings: DataFrame, epoch: int) -> DataFrame:
        def evolve(population: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                _evolve(population, capacity, config, epoch), schema
            )

        islands = packings.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(evolve, _PACKING_SCHEMA)

    packings = (
        items.groupBy("shard")
        .agg(sort_array(collect_list(col("size").cast("int"))).alias("lengths"))
        .withColumn("island", explode(lit(list(range(config.islands)))))
        .withColumn("packing", lit(None).cast(ArrayType(INT)))
    )
    for epoch in range(config.epochs):
        packings = run_epoch(packings, epoch)
    best = F.min(struct("bins", "evenness", "packing"))["packing"]
    return packings.groupBy("shard").agg(best.alias("packing"))


def _evolve(
    rows: pa.Table, capacity: int, config: SearchConfig, epoch: int
) -> list[dict]:
    """Return an island's next population, plus a copy of its best packing for the next island."""
    shard = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy()
    rng = np.random.default_rng([config.seed, shard, island_id, epoch])
    island = Island(lengths.astype(np.int64), capacity, rng)
    # Sort the packings so the result does not depend on shuffle order.
    packings = (packing.values.to_numpy() for packing in rows["packing"].drop_null())
    population = sorted(packings, key=np.ndarray.tobytes)
    population = island.evolve(population, config.population, config.children_per_epoch)
    assignments = [(island_id, packing) for packing in population]
    assignments.append(((island_id + 1) % config.islands, population[0]))
    return [
        {
            "shard": shard,
            "island": target,
            "lengths": lengths,
            "packing": packing.astype(np.int32),
        }
        | dict(zip(("bins", "evenness"), island.cost(packing), strict=True))
        for target, packing in assignments
    ]
