"""Gray-order hierarchical index, built by each task over its cells of fingerprints.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Codes adjacent in Gray order share many bits. Consecutive codes are grouped into
nodes that store their common bits, and consecutive nodes into parent nodes. Bits stored in a parent
are masked out in its descendants. A search accumulates the Hamming distance as it descends and
prunes a subtree as soon as the threshold is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillstar.llm.batches import run_starts, expand_run_lengths

_FAN_OUT = 4
_SEARCHES_AT_ONCE = 65_536


class Level(NamedTuple):
    """The nodes at one tree level, with the offsets at which each parent's children start."""

    patterns: np.ndarray
    masks: np.ndarray
    last_leaves: np.ndarray
    child_offsets: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def find_components_within_cells(
    cells: np.ndarray, codes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each code to the representative code of its connected component within its cell."""
    order = np.lexsort((gray_rank(codes), cells))
    cells, codes = cells[order], codes[order]
    roots = np.arange(len(codes))
    for left, right in near_pairs(cells, codes, max_distance):
        roots = merge_groups(roots, left, right)
    return codes[roots][np.argsort(order)]


def build_levels(cells: np.ndarray, codes: np.ndarray) -> list[Level]:
    """Build one tree per cell, bottom-up. Codes must be sorted by cell and Gray rank."""
    levels = []
    and_bits = codes
    or_bits = codes
    last_leaves = np.arange(len(codes))
    while len(cell_starts := run_starts(cells)) < len(cells):
        _, positions = expand_run_lengths(np.diff(cell_starts, append=len(cells)))
        starts = np.flatnonzero(positions % _FAN_OUT == 0)
        offsets = np.append(starts, len(cells))
        parent_and_bits = np.bitwise_and.reduceat(and_bits, starts)
        parent_or_bits = np.bitwise_or.reduceat(or_bits, starts)
        parent_varying_bits = np.repeat(
            parent_and_bits ^ parent_or_bits, np.diff(offsets)
        )
        levels.append(
            Level(
                and_bits,
                ~(and_bits ^ or_bits) & parent_varying_bits,
                last_leaves,
                offsets,
            )
        )
        and_bits = parent_and_bits
        or_bits = parent_or_bits
        cells = cells[starts]
        last_leaves = last_leaves[offsets[1:] - 1]
    return levels


def near_pairs(
    cells: np.ndarray, codes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for codes in the same cell and within ``max_distance`` bits."""
    levels = build_levels(cells, codes)
    roots, _ = expand_run_lengths(np.diff(run_starts(cells), append=len(cells)))
    stack = [
        (len(levels), np.arange(len(codes)), roots, np.zeros(len(codes), np.uint8))
    ]
    while stack:
        height, queries, nodes, distances = stack.pop()
        if height == 0:
            yield queries, nodes
            continue
        level = levels[height - 1]
        child_starts = level.child_offsets[nodes]
        parents, positions = expand_run_lengths(
            level.child_offsets[nodes + 1] - child_starts
        )
        queries = queries[parents]
        nodes = child_starts[parents] + positions
        mismatches = np.bitwise_count(
            (codes[queries] ^ level.patterns[nodes]) & level.masks[nodes]
        )
        distances = distances[parents] + mismatches
        candidates = np.flatnonzero(
            (distances <= max_distance) & (level.last_leaves[nodes] > queries)
        )
        for start in range(0, len(candidates), _SEARCHES_AT_ONCE):
            batch = candidates[start : start + _SEARCHES_AT_ONCE]
            stack.append((height - 1, queries[batch], nodes[batch], distances[batch]))


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each pair. ``roots`` maps an index to the lowest in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
