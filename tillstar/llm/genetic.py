"""Evolution of a single island of the grouping genetic algorithm between migrations.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996): genes are whole
bins. A packing is an array mapping each item to its bin, with bins numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 16
_MUTATED_BINS = 3
_ORDER_NOISE = 0.1


@dataclass
class Island:
    """Evolves packings of items of the given lengths."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to ``children`` offspring and return the population, best first.

        Stops early and returns only the best packing if it reaches the lower bound on bins. An
        empty population is seeded with best-fit decreasing, so the result is never worse than that.
        """
        ranked = sorted(population or [self._first_guess(0.0)], key=self.cost)
        min_bins = self.lower_bound()
        for _ in range(children):
            if self.cost(ranked[0])[0] == min_bins:
                return ranked[:1]
            if len(ranked) < size:
                child = self._first_guess(_ORDER_NOISE)
            else:
                receiver, donor = sorted(
                    self.random.choice(len(ranked), 2, replace=False)
                )
                child = self.mutate(self.cross(ranked[receiver], ranked[donor]))
            insort(ranked, child, key=self.cost)
            del ranked[size:]
        return ranked

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then more uneven loads.

        Uneven loads leave the emptiest bin closer to being eliminated.
        """
        loads = self._fills(packing)
        return len(loads), -float(np.sum((loads / self.capacity) ** 2))

    def lower_bound(self) -> int:
        """Return a lower bound on bins, from the total length and the items over half capacity."""
        length_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(length_bound, int(np.sum(2 * self.lengths > self.capacity)))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, then repack the receiver bins that held their items."""
        loads = self._fills(donor)
        well_filled = self.random.permutation(np.flatnonzero(loads >= np.median(loads)))
        count = self.random.integers(min(len(well_filled), _MAX_INJECTED_BINS)) + 1
        is_injected = np.isin(donor, well_filled[:count])
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child, 0.0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the items of a few random bins, preferring bins with more free space."""
        residuals = self.capacity - self._fills(packing)
        removed_bins = np.argsort(-residuals * self.random.random(len(residuals)))[
            :_MUTATED_BINS
        ]
        return self._best_fit(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing), _ORDER_NOISE
        )

    def _first_guess(self, noise: float) -> np.ndarray:
        return self._best_fit(np.full(len(self.lengths), _UNASSIGNED), noise)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Pack unassigned items using best-fit decreasing, perturbing their order by ``noise``."""
        is_assigned = packing != _UNASSIGNED
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        packing[is_assigned] = np.unique(packing[is_assigned], return_inverse=True)[1]
        residuals = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned]
        ).astype(int)
        n_bins = len(residuals)
        open_bins = np.flatnonzero(residuals)
        bins_by_residual = sorted(
            zip(residuals[open_bins].tolist(), open_bins.tolist(), strict=True)
        )
        noisy_lengths = self.lengths[unassigned] * (
            1 + noise * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        assignments = []
        for length in self.lengths[unassigned].tolist():
            best_index = bisect_left(bins_by_residual, (length,))
            if best_index < len(bins_by_residual):
                residual, target_bin = bins_by_residual.pop(best_index)
            else:
                residual = self.capacity
                target_bin = n_bins
                n_bins = n_bins + 1
            if residual > length:
                insort(bins_by_residual, (residual - length, target_bin))
            assignments.append(target_bin)
        packing[unassigned] = assignments
        return packing
