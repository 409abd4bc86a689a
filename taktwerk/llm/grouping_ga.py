"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing is an array mapping each item to a bin id, with ids contiguous from 0. The genes are
whole bins (Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_ELIMINATED_BINS = 12


class Island:
    """A small population of packings of the same items, evolved by steady-state replacement."""

    def __init__(
        self,
        sizes: np.ndarray,
        capacity: int,
        population: int,
        rng: np.random.Generator,
        packings: Sequence[np.ndarray] = (),
    ) -> None:
        """Seed with the best of ``packings``, or with best-fit decreasing and random variants."""
        self._sizes = sizes
        self._capacity = capacity
        self._rng = rng
        self._fewest_possible = lower_bound(sizes, capacity)
        if not packings:
            empty = np.full(len(sizes), _UNASSIGNED)
            packings = [
                self._refill(empty, disorder)
                for disorder in np.linspace(0, 1, population)
            ]
        self._members = [(self._merit(packing), packing) for packing in packings]
        self._members.sort(key=lambda member: member[0], reverse=True)
        del self._members[population:]

    @property
    def packings(self) -> list[np.ndarray]:
        """The population in descending order of fitness."""
        return [packing for _, packing in self._members]

    def evolve(self, n_children: int) -> None:
        """Breed children, each replacing the worst packing if its fitness is higher and unique."""
        for _ in range(n_children):
            if self.packings[0].max() < self._fewest_possible:
                return
            child = self.crossover(self._tournament(), self._tournament())
            fitness = self._merit(child)
            if (
                mutant_fitness := self._merit(mutant := self.mutation(child))
            ) > fitness:
                fitness, child = mutant_fitness, mutant
            if fitness > self._members[-1][0] and all(
                fitness != other for other, _ in self._members
            ):
                self._members[-1] = (fitness, child)
                self._members.sort(key=lambda member: member[0], reverse=True)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins containing items that are in emptier receiver bins.

        Receiver bins holding any injected item are removed to avoid duplicates. Their remaining
        items are reinserted using best fit.
        """
        donor_loads = self._fills(donor)
        in_emptier_bin = self._fills(receiver)[receiver] < donor_loads[donor]
        well_filled = donor_loads[donor] >= np.median(donor_loads)
        injected_bins = self._some(
            np.unique(donor[in_emptier_bin & well_filled]), _MAX_INJECTED_BINS
        )
        is_injected = np.isin(donor, injected_bins)
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._refill(child, disorder=0)

    def mutation(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate the emptiest bin and a few random ones, then reinsert their items by best fit."""
        loads = self._fills(packing)
        underfilled_bins = self._some(
            np.flatnonzero(loads < self._capacity), _MAX_ELIMINATED_BINS
        )
        random_bins = self._some(np.arange(len(loads)), _MAX_ELIMINATED_BINS // 4)
        is_evicted = np.isin(
            packing, [np.argmin(loads), *underfilled_bins, *random_bins]
        )
        return self._refill(
            np.where(is_evicted, _UNASSIGNED, packing), self._rng.random()
        )

    def _refill(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Insert the unassigned items using best-fit decreasing.

        ``disorder`` randomly perturbs the order of items no larger than half a bin.
        """
        items = np.flatnonzero(packing == _UNASSIGNED)
        sizes = self._sizes[items]
        jitter = disorder * self._rng.random(len(items)) * (2 * sizes <= self._capacity)
        order = np.argsort(sizes * (jitter - 1), kind="stable")
        return best_fit(self._sizes, self._capacity, packing, items[order])

    def _merit(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the fitness, preferring fewer bins and then a higher sum of squared loads.

        Uneven loads score higher because nearly empty bins are easier to eliminate.
        """
        loads = self._fills(packing)
        return -len(loads), int(loads @ loads)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    def _tournament(self) -> np.ndarray:
        return self._members[self._rng.integers(len(self._members), size=2).min()][1]

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        count = min(len(bins), self._rng.integers(max_count) + 1)
        return self._rng.choice(bins, count, replace=False)


def best_fit(
    sizes: np.ndarray, capacity: int, packing: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Insert each of the unassigned ``items``, in order, into the fullest bin that can hold it."""
    packing, is_assigned = packing.copy(), packing != _UNASSIGNED
    loads = np.bincount(packing[is_assigned], sizes[is_assigned]).astype(np.int64)
    packing[is_assigned] = (np.cumsum(loads > 0) - 1)[packing[is_assigned]]
    residuals = capacity - loads[loads > 0]
    n_bins = len(residuals)
    open_bins = np.flatnonzero(residuals >= sizes[items].min(initial=capacity))

    bins_by_residual = defaultdict(list)
    for bin_id, residual in zip(open_bins.tolist(), residuals[open_bins].tolist()):
        bins_by_residual[residual].append(bin_id)
    sorted_residuals = sorted(bins_by_residual)
    assignments = []
    for size in sizes[items].tolist():
        index = bisect_left(sorted_residuals, size)
        if index == len(sorted_residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = sorted_residuals[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del sorted_residuals[index]
        if residual > size:
            if not bins_by_residual[residual - size]:
                insort(sorted_residuals, residual - size)
            bins_by_residual[residual - size].append(bin_id)
        assignments.append(bin_id)
    packing[items] = assignments
    return packing


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    sizes = np.sort(sizes)
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    cutoffs = np.unique(np.append(sizes[2 * sizes <= capacity], 0))
    # For each cutoff, ignore smaller items; those above capacity - cutoff count as a whole bin.
    start = np.searchsorted(sizes, cutoffs)
    stop = np.searchsorted(sizes, capacity - cutoffs + 1)
    volume_bounds = (
        len(sizes) - stop - (prefix_sums[start] - prefix_sums[stop]) // capacity
    )
    return int(max(volume_bounds.max(), np.count_nonzero(2 * sizes > capacity)))
