from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, executed_plan, values
from tillstar.llm import neighbours, queries
from tillstar.llm.multi_index import traverse_cells
from tillstar.llm.neighbours import (
    build_index,
    calibrate_candidate_count,
    nearest_neighbours,
    select_valid_vectors,
)
from tillstar.schema import BIGINT, DOUBLE, struct_of
from tillstar.session import setting, create_small_dataframe

VECTOR_SCHEMA = struct_of(vec_id=BIGINT, embedding=ArrayType(DOUBLE))


def brute_force_neighbours(rows, query_ids, k: int) -> list[tuple]:
    vectors = dict(rows)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).cumsum(1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        results += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return results


def recall(results, ground_truth) -> float:
    expected = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in ground_truth
    }
    assert len(results) == len(ground_truth)
    return sum(
        (row.query_id, row.vec_id, row.score) in expected for row in results
    ) / len(ground_truth)


def test_traversal_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = rng.normal(size=(2, 9, 3))
    query = rng.normal(size=6)
    distances = -(codebooks[0] @ query[:3])[:, None] - codebooks[1] @ query[3:]
    assert (
        list(traverse_cells(query, codebooks))
        == np.argsort(distances, axis=None).tolist()
    )


def test_embedding_search_meets_recall_target(spark, data_dir):
    rows = values(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    ground_truth = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    assert recall(neighbours_df.collect(), ground_truth) >= 0.9
    assert "Join" not in executed_plan(neighbours_df)


def test_clustered_unnormalized_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 15)) * rng.uniform(0.5, 2, (60, 1))
    rows = list(
        enumerate(
            (rng.choice(centroids, 8000) + rng.normal(0, 0.1, (8000, 15))).tolist()
        )
    )
    vectors = select_valid_vectors(create_small_dataframe(spark, rows, VECTOR_SCHEMA))
    index = build_index(vectors)
    query_vectors = vectors.filter("id % 10 = 0")
    n_candidates = calibrate_candidate_count(index, query_vectors, k=10, recall=0.96)
    assert index.cell_sizes.sum() == 8000 and n_candidates < 1200
    results = neighbours.search(index, query_vectors, 10, n_candidates).collect()
    assert recall(results, brute_force_neighbours(rows, range(0, 8000, 10), 10)) >= 0.9


def test_oversized_cell_spans_shards_and_ties_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SHARD_ROWS", 25)
    rng = np.random.default_rng(3)
    rows = [
        (n, [0.3, 2.1, -1.7] if n % 2 else rng.normal(size=3).tolist())
        for n in range(400)
    ]
    df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        results = nearest_neighbours(df, df.filter("vec_id % 7 = 0"), 5, 1.0).collect()
    assert_same_rows(results, brute_force_neighbours(rows, range(0, 400, 7), 5))


def test_deduplication_avoids_pairwise_scoring_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ASKERS_PER_BUNDLE", 200)
    rng = np.random.default_rng(4)
    rows = [
        (n, [0.0, 3.0, -2.0] if n % 10 else rng.normal(size=3).tolist())
        for n in range(1000)
    ]
    vectors = select_valid_vectors(create_small_dataframe(spark, rows, VECTOR_SCHEMA))
    index = neighbours.prune_duplicate_vectors(build_index(vectors), k=5)
    assert index.cell_sizes.sum() == 100 + 6
    query_groups = values(neighbours._group_duplicate_queries(vectors), "askers")
    assert len(query_groups) == 100 + 5 and max(map(len, query_groups)) < 250
    results = neighbours.search(index, vectors, 5, candidates=1000).collect()
    assert_same_rows(results, brute_force_neighbours(rows, range(1000), 5))


def test_cell_of_near_duplicate_vectors_spans_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SHARD_ROWS", 7)
    rows = list(enumerate(np.random.default_rng(5).normal(1, 1e-6, (200, 4)).tolist()))
    df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    results = nearest_neighbours(df, df.filter("vec_id % 7 = 0"), 5, 1.0).collect()
    assert_same_rows(results, brute_force_neighbours(rows, range(0, 200, 7), 5))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_small_dataframe(
        spark, [*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA
    )
    df = with_colliding_columns(df, "id", "vector", "cell")
    padded_rows = [(1, [1.0, 2.0, 0.0]), (2, [3.0, 0.0, 0.0]), (3, [-1.0, 0.0, 5.0])]
    results = nearest_neighbours(df, df, 20).collect()
    assert_same_rows(results, brute_force_neighbours(padded_rows, [1, 2, 3], 20))


@pytest.mark.parametrize(("indexed", "asking"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_when_no_neighbours_exist(spark, indexed, asking):
    dfs = (
        create_small_dataframe(spark, [(1, [1.0])] * count, VECTOR_SCHEMA)
        for count in (indexed, asking)
    )
    assert nearest_neighbours(*dfs, k=3).isEmpty()
