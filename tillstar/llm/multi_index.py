"""Numerical routines for the inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook. A *cell* is a pair of centroids, numbered
``first * centroids + second``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import run_starts, run_slices, expand_run_lengths

_LLOYD_STEPS = 12
_VECTOR_BATCH_SIZE = 4096
_ROUNDING_MARGIN = 1e-12


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.astype(np.float64).reshape(-1, width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[expand_run_lengths(lengths)] = values
    return matrix[:, :width]


def fit_codebooks(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit a k-means codebook to each half of the vectors in a shuffled sample.

    The returned array is indexed by half, centroid and component.
    """
    codebooks = []
    for subvectors in np.hsplit(sample, 2):
        _, unique_indices = np.unique(subvectors, axis=0, return_index=True)
        codebook = subvectors[np.resize(np.sort(unique_indices), num_centroids)]
        for _ in range(_LLOYD_STEPS):
            labels = _nearest_centroids(subvectors, codebook)
            order = np.argsort(labels, kind="stable")
            for cluster in run_slices(labels[order]):
                codebook[labels[order[cluster.start]]] = subvectors[
                    order[cluster]
                ].mean(0)
        codebooks.append(codebook)
    return np.stack(codebooks)


def assign_cells(vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return the cell id of each vector."""
    first, second = map(_nearest_centroids, np.hsplit(vectors, 2), codebooks)
    return first * codebooks.shape[1] + second


def traverse_cells(query: np.ndarray, codebooks: np.ndarray) -> Iterator[int]:
    """Yield all cells by ascending summed centroid distance, using the multi-sequence algorithm.

    The distance is the negated inner product with the query. The heap holds only the frontier of
    the visited pairs, so the cost scales with the number of cells consumed.
    """
    num_centroids = codebooks.shape[1]
    distances = -np.einsum("hcd,hd->hc", codebooks, query.reshape(2, -1))
    rows, columns = np.argsort(distances, axis=1, kind="stable").tolist()
    first, second = np.sort(distances, axis=1).tolist()
    frontier = [(first[0] + second[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * num_centroids + columns[j]
        if j == 0 and i + 1 < num_centroids:
            heapq.heappush(frontier, (first[i + 1] + second[0], i + 1, 0))
        if j + 1 < num_centroids:
            heapq.heappush(frontier, (first[i] + second[j + 1], i, j + 1))


def top_k_matches(
    scores: np.ndarray,
    k: int,
    queries: tuple[np.ndarray, np.ndarray],
    entries: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Return the top ``k`` entries for each query, ignoring scores of ``-inf``.

    ``queries`` and ``entries`` are ``(ids, vectors)`` pairs. Rounding in a matrix product varies by
    position, so the top candidates are rescored in component order to make equal vectors tie
    exactly.
    """
    (query_ids, query_vectors), (ids, vectors) = queries, entries
    kth = max(len(ids) - k, 0)
    margin = _ROUNDING_MARGIN * np.abs(query_vectors).sum(1) * np.abs(vectors).max()
    cutoff = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - margin, np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= cutoff[:, None])
    exact = np.empty(len(rows))
    for batch in run_slices(np.arange(len(rows)) // _VECTOR_BATCH_SIZE):
        exact[batch] = (query_vectors[rows[batch]] * vectors[columns[batch]]).cumsum(1)[
            :, -1
        ]
    order = np.lexsort((ids[columns], -exact, rows))
    top = order[expand_run_lengths(np.diff(run_starts(rows), append=len(rows)))[1] < k]
    matches = {
        "query_id": query_ids[rows[top]],
        "vec_id": ids[columns[top]],
        "score": exact[top],
    }
    return pa.record_batch(matches)


def _nearest_centroids(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    half_sq_norms = (codebook**2).sum(1) / 2
    batches = np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ codebook.T - half_sq_norms).argmax(1) for batch in batches]
    )
