"""Sequence packing plans built from a length histogram using linear grouping.

This implements the bin packing scheme of Fernandez de la Vega and Lueker (1981), solving the
configuration LP with the column generation method of Gilmore and Gomory (1961). It operates on
counts and on runs of identically filled sequences, so its cost and the plan size depend on the
capacity rather than the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50


@dataclass(frozen=True)
class LinearGrouping:
    """Sequence ``capacity`` and granularity settings for linear grouping."""

    capacity: int = 2048
    n_groups: int = 256
    """Number of length groups. Rounding wastes about one in every ``n_groups`` sequences."""
    large_share: float = 1 / 4
    """Pieces longer than this fraction of the capacity are treated as large."""


class Placement(NamedTuple):
    """The assignment of ``n_pieces`` equal-length pieces, starting at rank ``first_rank``.

    They fill consecutive sequences, ``per_sequence`` in each, placed contiguously from ``offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


class PackingPlan:
    """The ``placements`` that pack all pieces in a histogram into ``n_sequences`` sequences."""

    def __init__(self, histogram: Mapping[int, int], config: LinearGrouping) -> None:
        if any(not 0 < length <= config.capacity for length in histogram):
            raise ValueError(f"lengths must be between 1 and {config.capacity}")
        self.placements: list[Placement] = []
        self.n_sequences = 0
        self._capacity = config.capacity
        self._placed: Counter[int] = Counter()
        self._runs: list[_SequenceRun] = []

        threshold = config.large_share * config.capacity
        large_counts = {
            length: count for length, count in histogram.items() if length > threshold
        }
        # A full-capacity piece fills a sequence on its own, so exclude it from grouping.
        large_counts.pop(config.capacity, None)
        groups = group_by_rounded_length(large_counts, config.n_groups)
        demand = {size: group.total() for size, group in groups.items()}
        for sizes, copies in solve_configurations(demand, config.capacity):
            self._substitute(self._open(copies), [groups[size] for size in sizes])
        for length in sorted(histogram, reverse=True):
            self._best_fit(length, histogram[length] - self._placed[length])

    def _substitute(self, run: _SequenceRun, slots: list[Counter[int]]) -> None:
        """Fill each slot of a configuration with actual pieces from its group, longest first."""
        pending = [run]
        for group in slots:
            filled = []
            while pending and group:
                run, length = pending.pop(0), max(group)
                if group[length] < run.size:
                    run, remainder = _split(run, group[length])
                    pending.insert(0, remainder)
                filled.append(self._put(run, length, 1))
                group -= Counter({length: run.size})
            pending = filled + pending
        for run in pending:
            insort(self._runs, run)

    def _best_fit(self, length: int, count: int) -> None:
        """Place each piece in the sequence with the tightest fit, or in a new one if none fits."""
        while count:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx < len(self._runs):
                run = self._runs.pop(best_idx)
            else:
                run = self._open(max(count // (self._capacity // length), 1))
            per_sequence = min(run.room // length, count)
            if count // per_sequence < run.size:
                run, remainder = _split(run, count // per_sequence)
                insort(self._runs, remainder)
            insort(self._runs, self._put(run, length, per_sequence))
            count -= run.size * per_sequence

    def _open(self, size: int) -> _SequenceRun:
        self.n_sequences += size
        return _SequenceRun(self._capacity, self.n_sequences - size, size)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        count = run.size * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, self._placed[length], count, run.first, per_sequence, offset
            )
        )
        self._placed[length] += count
        return run._replace(room=run.room - per_sequence * length)


def group_by_rounded_length(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, Counter[int]]:
    """Divide pieces, longest first, into equal-count groups keyed by their maximum length."""
    group_size = -(-sum(histogram.values()) // n_groups)
    groups: dict[int, Counter[int]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups.setdefault(length, Counter())
                free_slots = group_size
            n_assigned = min(count, free_slots)
            group[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def solve_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP for the fewest sequences and return (sizes, copies) pairs.

    The fractional solution is rounded down, which leaves at most one sequence's worth of pieces
    unassigned for each size.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    copies = basis_inv @ np.array([demand[size] for size in sizes], float)
    candidates = basis.copy()
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
        entering = candidates[np.argmax(candidates @ dual_prices)]
        if entering @ dual_prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inv @ entering
        eligible = np.flatnonzero(direction > _EPSILON)
        leaving = eligible[np.argmin(copies[eligible] / direction[eligible])]
        step = copies[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        copies = np.maximum(copies - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        basis[leaving], copies[leaving], basis_inv[leaving] = entering, step, pivot_row
    rounded = zip(basis.astype(int), np.floor(copies + _EPSILON).astype(int).tolist())
    return [
        (np.repeat(sizes, counts).tolist(), copies)
        for counts, copies in rounded
        if copies
    ]


def _solve_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > 0):
        size = sizes[item]
        for _ in range(capacity // size):
            value_with_item = best_value[:-size] + dual_prices[item]
            last_added[size:][value_with_item > best_value[size:]] = item
            best_value[size:] = np.maximum(best_value[size:], value_with_item)
    configurations = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while len(unfinished := np.flatnonzero(last_added[remaining_capacity] >= 0)):
        items = last_added[remaining_capacity[unfinished]]
        configurations[unfinished, items] += 1
        remaining_capacity[unfinished] -= sizes[items]
    return configurations


def _split(run: _SequenceRun, size: int) -> tuple[_SequenceRun, _SequenceRun]:
    return run._replace(size=size), _SequenceRun(
        run.room, run.first + size, run.size - size
    )
