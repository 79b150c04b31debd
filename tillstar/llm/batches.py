"""Helpers for processing Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024

_MEMO_BYTES = 16 * 1024 * 1024


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``size`` bytes, keeping each text intact."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return run_slices(np.cumsum(lengths, dtype=np.int64) // size)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, matching :func:`tillstar.llm.text.words`."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, tokens.values.filter(is_word))


def concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def run_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of equal keys."""
    bounds = [*run_starts(*keys).tolist(), len(keys[0])]
    return (slice(start, stop) for start, stop in pairwise(bounds))


class WordCache:
    """Memoizes an expensive per-word function so that frequent words are computed only once.

    When full, the cache evicts the newest half of its entries, since frequent words appear early.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        vocabulary = encoded.dictionary
        new_words = vocabulary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        num_retained = len(vocabulary)
        while (
            vocabulary[:num_retained].nbytes + values[:num_retained].nbytes
            > _MEMO_BYTES
        ):
            num_retained //= 2
        self._words, self._values = vocabulary[:num_retained], values[:num_retained]
        return values.take(encoded.indices[num_cached:])

    def joined(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate the per-word results for each text. Requires a list-valued function."""
        words = split_words(texts)
        return concat_lists(self(words.values), words.offsets)
