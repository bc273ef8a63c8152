"""Bin packing over a histogram of item lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker (1981): large items are sorted into groups of equal cardinality and rounded
up to their group's maximum length; a linear programme chooses how often to use each configuration of those few
sizes; the actual lengths are substituted for the rounded ones; and small items fill the remaining space using best-fit.

Items of equal length and bins with identical contents are processed in runs, so the running time and plan size
depend on the capacity and the number of groups rather than on the number of items.
"""

from bisect import bisect_left, insort
from collections import deque
from typing import NamedTuple

import numpy as np

PRICING_ROUNDS = 60

_TOLERANCE = 1e-7


class PlacementRun(NamedTuple):
    """An assignment of ``n_items`` items of one ``length``, starting at ``first_rank`` within that length, to
    consecutive bins starting at ``first_bin``. Each bin gets ``per_bin`` items, beginning at ``first_offset``.
    """

    length: int
    first_rank: int
    n_items: int
    per_bin: int
    first_bin: int
    first_offset: int


def plan_packing(
    histogram: dict[int, int],
    capacity: int,
    n_groups: int,
    large_threshold: float,
    pricing_rounds: int = PRICING_ROUNDS,
) -> list[PlacementRun]:
    """Pack ``histogram[length]`` items of each length. Items longer than ``large_threshold * capacity`` are large."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    bins = _Bins(capacity, histogram)
    large = {
        length: count
        for length, count in histogram.items()
        if large_threshold * capacity < length < capacity
    }
    if groups := build_linear_groups(large, n_groups):
        sizes = np.array([group[0][0] for group in groups])
        demands = np.array([sum(count for _, count in group) for group in groups])
        for configuration, n_bins in zip(
            *choose_configurations(sizes, demands, capacity, pricing_rounds)
        ):
            bins.substitute(
                [
                    groups[group]
                    for group in np.repeat(np.arange(len(groups)), configuration)
                ],
                int(n_bins),
            )
    for length in sorted(histogram, reverse=True):
        bins.best_fit(length)
    return bins.runs


def build_linear_groups(
    histogram: dict[int, int], n_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split the items, longest first, into groups of equal cardinality. Each group holds (length, count) pairs."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append(deque())
                free_slots = cardinality
            n_taken = min(count, free_slots)
            groups[-1].append((length, n_taken))
            count = count - n_taken
            free_slots = free_slots - n_taken
    return groups


def choose_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, pricing_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of item counts per size) and the number of bins for each, rounded down.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961) to minimise the bins needed to
    meet the demands. Every intermediate basis is feasible, so stopping early may use more bins but never drops items.
    """
    n_sizes = len(sizes)
    basis = np.eye(n_sizes)
    inverse = np.eye(n_sizes)
    prices = np.ones(n_sizes)
    # Perturb the demands to break ties, since equal demands would make nearly every pivot degenerate.
    solution = demands / demands.max() + _TOLERANCE * np.random.default_rng(0).random(
        n_sizes
    )
    for _ in range(pricing_rounds):
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        if (candidates @ prices).max() <= 1 + _TOLERANCE:
            break
        for _ in range(n_sizes):
            gains = candidates @ prices - 1
            entering = candidates[gains.argmax()]
            if gains.max() <= _TOLERANCE:
                break
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible = np.flatnonzero(direction > _TOLERANCE)
            nonzero = np.flatnonzero(abs(direction) > _TOLERANCE**2)
            leaving = eligible[(solution[eligible] / direction[eligible]).argmin()]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
            solution -= direction * step
            prices -= gains.max() * pivot_row
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    bin_counts = np.floor(inverse @ demands + _TOLERANCE).astype(np.int64)
    return basis[bin_counts > 0].astype(np.int64), bin_counts[bin_counts > 0]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-priced configuration that contains it."""
    best = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Break price ties in favour of the fuller configuration.
    for item, (size, price) in enumerate(
        zip(sizes, prices + _TOLERANCE * sizes / capacity)
    ):
        while (improved := np.flatnonzero(best[:-size] + price > best[size:])).size:
            best[improved + size], last_item[improved + size] = (
                best[improved] + price,
                item,
            )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while (active := np.flatnonzero(last_item[free_space] >= 0)).size:
        items = last_item[free_space[active]]
        configurations[active, items] += 1
        free_space[active] -= sizes[items]
    return configurations


class _Bins:
    """Packing state, with open bins stored as (free space, first bin, bin count) ranges sorted by free space."""

    def __init__(self, capacity: int, histogram: dict[int, int]):
        self.runs: list[PlacementRun] = []
        self._capacity = capacity
        self._histogram = histogram
        self._placed = dict.fromkeys(histogram, 0)
        self._stretches: list[tuple[int, int, int]] = []
        self._n_bins = 0

    def substitute(self, slots: list[deque[tuple[int, int]]], max_bins: int) -> None:
        """Open up to ``max_bins`` bins, each with one actual item from every group in ``slots``."""
        allocations = [_take(group, max_bins) for group in slots]
        while allocations := [allocation for allocation in allocations if allocation]:
            n_bins = min(allocation[0][1] for allocation in allocations)
            free_space = self._capacity
            for allocation in allocations:
                ((length, _),) = _take(allocation, n_bins)
                free_space = self._place(length, 1, self._n_bins, n_bins, free_space)
            self._keep(free_space, self._n_bins, n_bins)
            self._n_bins += n_bins

    def best_fit(self, length: int) -> None:
        """Assign each unplaced item of this length to the fullest bin it fits in."""
        while unplaced := self._histogram[length] - self._placed[length]:
            best_idx = bisect_left(self._stretches, (length,))
            if best_idx < len(self._stretches):
                free_space, first_bin, available = self._stretches.pop(best_idx)
            else:
                free_space = self._capacity
                first_bin = self._n_bins
                available = -(-unplaced // (self._capacity // length))
                self._n_bins += available
            per_bin = min(free_space // length, unplaced)
            n_bins = min(available, unplaced // per_bin)
            self._keep(
                self._place(length, per_bin, first_bin, n_bins, free_space),
                first_bin,
                n_bins,
            )
            self._keep(free_space, first_bin + n_bins, available - n_bins)

    def _place(
        self, length: int, per_bin: int, first_bin: int, n_bins: int, free_space: int
    ) -> int:
        self.runs.append(
            PlacementRun(
                length,
                self._placed[length],
                n_bins * per_bin,
                per_bin,
                first_bin,
                self._capacity - free_space,
            )
        )
        self._placed[length] += n_bins * per_bin
        return free_space - per_bin * length

    def _keep(self, free_space: int, first_bin: int, n_bins: int) -> None:
        if free_space and n_bins:
            insort(self._stretches, (free_space, first_bin, n_bins))


def _take(group: deque[tuple[int, int]], n_items: int) -> deque[tuple[int, int]]:
    """Remove and return up to ``n_items`` items from the front of a group."""
    taken = deque()
    while n_items and group:
        length, count = group.popleft()
        if count > n_items:
            group.appendleft((length, count - n_items))
        taken.append((length, min(count, n_items)))
        n_items -= taken[-1][1]
    return taken
