"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Codebooks are fitted on a bounded sample, and every row is indexed. Entries are partitioned in cell
order into shards of bounded size, so a large cell spans several shards. Each query traverses the
centroid pairs until it has enough candidates, and is routed to the shards that hold those cells. A
task keeps one shard in memory, streams its queries, and reranks by exact inner product. Duplicate
queries are grouped and duplicate entries are pruned by id beforehand, which avoids comparing all
pairs of duplicates.

The candidate count is calibrated against brute-force results for a sample of the queries.
Unclustered vectors need a large fraction of the table, while clustered vectors need a small one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.functions.columns import named
from tillstar.llm.batches import lengths_to_offsets, run_slices, expand_run_lengths
from tillstar.llm.multi_index import (
    as_matrix,
    top_k_matches,
    assign_cells,
    fit_codebooks,
    traverse_cells,
)
from tillstar.operators.groups import with_group_aggregates
from tillstar.session import get_shuffle_partitions
from tillstar.storage import materialize

TARGET_RECALL = 0.96

# Limits on data collected to the driver. They keep the table of cell sizes within 8 MB.
MAX_CENTROIDS = 1024
MAX_TRAINING_VECTORS = 16_384
MAX_CALIBRATION_QUERIES = 200

MAX_SHARD_ROWS = 16_384
ASKERS_PER_BUNDLE = 16_384

_ROWS_PER_CELL = 16
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


class MultiIndex(NamedTuple):
    """Materialized ``id, vector, cell`` rows, both codebooks, and the row count of each cell."""

    entries: DataFrame
    codebooks: np.ndarray
    cell_sizes: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.codebooks.shape[2]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query by inner product.

    Returns ``query_id, rank, vec_id, score``. A query never matches its own id, and gets all
    candidates if there are fewer than ``k``. Ties are broken by ascending id.

    Rows are dropped if their id is null or their vector is null, zero, or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1.")
    index = prune_duplicate_vectors(
        build_index(select_valid_vectors(vectors, vec_id, embedding)), k
    )
    query_df = materialize(select_valid_vectors(queries, vec_id, embedding))
    return search(
        index, query_df, k, calibrate_candidate_count(index, query_df, k, target_recall)
    )


def select_valid_vectors(
    df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Return ``id, vector`` rows with a non-null id and a finite, non-zero vector, one per id."""
    rows = df.select(named(vec_id).cast("long"), named(embedding)).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame, max_training_vectors: int = MAX_TRAINING_VECTORS
) -> MultiIndex:
    """Index the output of :func:`select_valid_vectors`, training on a hash-based sample."""
    vectors = materialize(vectors)
    count, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = 2 * math.ceil((max_length or 1) / 2)
    num_centroids = min(MAX_CENTROIDS, math.isqrt(count // _ROWS_PER_CELL) + 1)
    _, sample = _sample(vectors, count, max_training_vectors, width)
    codebooks = fit_codebooks(sample, num_centroids) if count else np.zeros((2, 1, 1))
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("int")
    def cell_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(as_matrix(batch, width), codebooks_bc.value), pa.int32()
        )

    return _stored(vectors.withColumn("cell", cell_udf("vector")), codebooks)


def prune_duplicate_vectors(index: MultiIndex, k: int) -> MultiIndex:
    """Drop duplicate vectors that cannot appear in the top ``k`` of any query.

    Equal vectors tie, and ties are broken by ascending id. An entry preceded by more than ``k``
    duplicates ranks below ``k`` of them even after excluding a self-match, so it needs no scoring.
    For ``k`` under 1,000, Spark applies the limit within each task before the shuffle, so a whole
    group of duplicates is not sent to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy("cell", "vector").orderBy("id"))
    ranked = index.entries.withColumn("place", row_number)
    return _stored(ranked.filter(col("place") <= k + 1).drop("place"), index.codebooks)


def calibrate_candidate_count(
    index: MultiIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Return the number of candidates per query needed to reach ``recall`` on a query sample."""
    ids, vectors = _sample(
        queries, queries.count(), MAX_CALIBRATION_QUERIES, index.width
    )
    cells = index.entries.select(col("id").alias("vec_id"), "cell")
    ground_truth = cells.join(
        broadcast(_brute_force(index, ids, vectors, k)), "vec_id"
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    sizes = index.cell_sizes.tolist()
    required_counts = []
    for query_id, vector in zip(ids, vectors, strict=True):
        neighbour_cells = true_cells[query_ids == query_id].tolist()
        unvisited, num_scanned, required_by_cell = set(neighbour_cells), 0, {}
        cell_iter = traverse_cells(vector, index.codebooks)
        while unvisited:
            cell = next(cell_iter)
            unvisited.discard(cell)
            required_by_cell[cell], num_scanned = (
                num_scanned + 1,
                num_scanned + sizes[cell],
            )
        required_counts += [required_by_cell[cell] for cell in neighbour_cells]
    return max(k + 1, int(np.quantile(required_counts or [0], recall, method="higher")))


def search(index: MultiIndex, queries: DataFrame, k: int, candidates: int) -> DataFrame:
    """Return the top ``k`` matches for each query from :func:`select_valid_vectors`.

    Each query probes whole cells until it has at least ``candidates`` entries to rerank.
    """
    query_groups = _group_duplicate_queries(queries)
    # Fetch one extra match, because each query then excludes its self-match.
    ranked = _rank_top_k(_search_shards(index, query_groups, k + 1, candidates), k + 1)
    matches = sort_array(collect_list("match")).alias("found")
    neighbours = F.slice(
        F.filter("found", lambda match: match["vec_id"] != col("id")), 1, k
    )
    return (
        ranked.select(
            col("query_id").alias("id"), struct(*ranked.columns[1:]).alias("match")
        )
        .unionByName(query_groups.drop("vector"), allowMissingColumns=True)
        .groupBy("id")
        .agg(matches, first("askers", ignorenulls=True).alias("askers"))
        .select(explode("askers").alias("id"), "found")
        .select("id", posexplode(neighbours))
        .select("id", col("pos") + 1, "col.vec_id", "col.score")
        .toDF(*ranked.columns)
    )


def _group_duplicate_queries(queries: DataFrame) -> DataFrame:
    """Group queries with equal vectors, salting the key to bound the group size.

    Returns ``id, vector, askers``, where ``askers`` lists the query ids and ``id`` is the smallest.
    """
    with_counts = with_group_aggregates(
        queries, ["vector"], ["id"], copies=(F.sum, lit(1))
    )
    salt = pmod(F.hash("id"), ceil(col("copies") / ASKERS_PER_BUNDLE)).alias("bundle")
    aggregates = F.min("id").alias("id"), collect_list("id").alias("askers")
    return materialize(
        with_counts.groupBy("vector", salt).agg(*aggregates).drop("bundle")
    )


def _stored(entries: DataFrame, codebooks: np.ndarray) -> MultiIndex:
    entries = materialize(entries)
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.shape[1] ** 2, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, sizes)


def _search_shards(
    index: MultiIndex, queries: DataFrame, k: int, candidates: int
) -> DataFrame:
    """Return each query's top ``k`` entries from every shard it probes."""
    spark = queries.sparkSession
    cell_offsets = lengths_to_offsets(index.cell_sizes)
    width = index.width
    parallelism = spark.sparkContext.defaultParallelism
    shard_rows = min(MAX_SHARD_ROWS, int(cell_offsets[-1]) // parallelism + 1)
    layout_bc = spark.sparkContext.broadcast((index.codebooks, cell_offsets))

    @arrow_udf("long")
    def shard_udf(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell, (_, offsets) = cells.to_numpy(), layout_bc.value
        position = offsets[cell] + hashes.to_numpy() % (
            offsets[cell + 1] - offsets[cell]
        )
        return pa.array(position // shard_rows)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, vector in enumerate(as_matrix(batch["vector"], width)):
                routes = _route_query(vector, *layout_bc.value, candidates, shard_rows)
                query_rows = batch.take(np.full(len(routes), row))
                yield pa.record_batch(query_rows.columns + routes.columns, column_names)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rerank(batches, k, width)

    # Queries are small but compute-heavy, so AQE must not coalesce their partitions by size.
    queries = queries.select("id", "vector").repartition(
        get_shuffle_partitions(spark), "id"
    )
    route_columns = {
        "shard": lit(None).cast("long"),
        "cells": lit(None).cast("array<int>"),
    }
    schema = queries.withColumns(route_columns).schema
    column_names = schema.names
    probes = queries.mapInArrow(build_probes, schema).withColumn("is_query", lit(1))
    entries = index.entries.withColumns(
        {"shard": shard_udf("cell", xxhash64("id")), "is_query": lit(0)}
    )
    return (
        entries.unionByName(probes, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "is_query", "cell")
        .mapInArrow(rerank, _MATCH_SCHEMA)
    )


def _sample(
    vectors: DataFrame, count: int, limit: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and vectors of at most ``limit`` rows, ordered by a hash of the id."""
    sample_key = pmod(xxhash64("id"), lit(2**31)) / 2**31
    prefiltered = vectors.filter(sample_key * count <= 2 * limit)
    rows = prefiltered.orderBy(sample_key, "id").limit(limit).toArrow()
    return rows["id"].to_numpy(), as_matrix(rows["vector"].combine_chunks(), width)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _brute_force(
    index: MultiIndex, ids: np.ndarray, vectors: np.ndarray, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries in one batched scan of all entries."""
    width = index.width

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["id"].to_numpy(), as_matrix(batch["vector"], width)
            yield top_k_matches(vectors @ entries[1].T, k + 1, (ids, vectors), entries)

    matches = index.entries.mapInArrow(scan, _MATCH_SCHEMA)
    return _rank_top_k(matches.filter(col("query_id") != col("vec_id")), k)


def _route_query(
    query: np.ndarray,
    codebooks: np.ndarray,
    offsets: np.ndarray,
    candidates: int,
    shard_rows: int,
) -> pa.RecordBatch:
    """Return the shards a query must be routed to, and the cells to probe in each."""
    probe_cells, num_entries = [], 0
    for cell in traverse_cells(query, codebooks):
        if size := offsets.item(cell + 1) - offsets.item(cell):
            probe_cells.append(cell)
            num_entries += size
            if num_entries >= candidates:
                break
    cells = np.sort(np.array(probe_cells, np.int32))
    first_shard = offsets[cells] // shard_rows
    last_shard = (offsets[cells + 1] - 1) // shard_rows
    cell_indices, shard_offsets = expand_run_lengths(last_shard - first_shard + 1)
    shards, counts = np.unique(
        first_shard[cell_indices] + shard_offsets, return_counts=True
    )
    cells_per_shard = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), cells[cell_indices]
    )
    return pa.record_batch({"shard": shards, "cells": cells_per_shard})


def _rerank(
    batches: Iterator[pa.RecordBatch], k: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches for each query in each shard.

    Input must be grouped by shard, with its entries first in cell order, followed by its queries.
    """
    chunks = (
        batch[run]
        for batch in batches
        for run in run_slices(batch["shard"].to_numpy(), batch["is_query"].to_numpy())
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0]):
        groups = groupby(shard_chunks, lambda chunk: chunk["is_query"][0].as_py())
        has_no_entries, first_group = next(groups)
        if has_no_entries:
            continue
        shard = pa.concat_batches(list(first_group))
        entries = shard["id"].to_numpy(), as_matrix(shard["vector"], width)
        for chunk in (chunk for _, group in groups for chunk in group):
            for start in range(0, len(chunk), _QUERY_BATCH_SIZE):
                block = chunk[start : start + _QUERY_BATCH_SIZE]
                queries = block["id"].to_numpy(), as_matrix(block["vector"], width)
                scores = _scores(
                    queries[1], block["cells"], entries[1], shard["cell"].to_numpy()
                )
                yield top_k_matches(scores, k, queries, entries)


def _scores(
    queries: np.ndarray,
    probes: pa.ListArray,
    entries: np.ndarray,
    entry_cells: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with entries in its probed cells, ``-inf`` elsewhere."""
    scores = np.full((len(queries), len(entries)), -np.inf)
    cells = probes.flatten().to_numpy()
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    query_idx = expand_run_lengths(probes.value_lengths().to_numpy())[0][order]
    for run in run_slices(cells):
        entry_slice = slice(
            *np.searchsorted(entry_cells, [cells[run.start], cells[run.start] + 1])
        )
        scores[query_idx[run], entry_slice] = (
            queries[query_idx[run]] @ entries[entry_slice].T
        )
    return scores
