"""Sequence packing from a length histogram, solved as a cutting stock problem by column generation.

A pattern is a multiset of lengths that fits in one sequence. The linear program (LP) minimises the number of
sequences needed to pack every item. It has one column per pattern, too many to enumerate, so the simplex method
solves a knapsack pricing problem to find the best patterns at the current dual prices. The size of the LP depends
on the sequence capacity, not on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

TOLERANCE = 1e-4

_EPSILON = 1e-9
_PIVOTS_PER_LENGTH = 3
_EXTRA_PIVOTS = 200
_CACHE_BLOCK_ROWS = 16
_COLUMNS_PER_PRICING = 48


def plan_patterns(demand: np.ndarray, tolerance: float = TOLERANCE) -> Counter[Pattern]:
    """Return pattern counts that provide exactly `demand[length]` slots for each length.

    The capacity is the last index of `demand`. The LP solution is first rounded down. Counts are then rounded up,
    largest fractional part first, while enough items remain. Any remaining items are packed greedily, longest first.
    """
    remaining = demand.astype(np.int64)
    plan = Counter()

    def add_pattern(pattern: Pattern, max_count: int) -> None:
        if (
            count := min(
                max_count,
                *(remaining[length] // n for length, n in Counter(pattern).items()),
            )
        ) > 0:
            np.subtract.at(remaining, list(pattern), count)
            plan[pattern] += int(count)

    relaxed = solve_relaxation(demand, tolerance, slack=1.0)
    for pattern, count in relaxed.items():
        add_pattern(pattern, int(count + _EPSILON))
    for pattern in sorted(
        relaxed, key=lambda pattern: plan[pattern] - relaxed[pattern]
    ):
        add_pattern(pattern, int(relaxed[pattern] - plan[pattern] >= 0.5))
    while remaining.any():
        add_pattern(_build_greedy_pattern(remaining), int(remaining.max()))
    return plan


def solve_relaxation(
    demand: np.ndarray, tolerance: float = TOLERANCE, slack: float = 0.0
) -> dict[Pattern, float]:
    """Solve the LP relaxation, returning fractional pattern counts that meet the demand exactly.

    Stops once the sequence count is within the relative `tolerance`, plus `slack` sequences, of a lower bound on
    the optimum. A pivot limit guards against stalling. Every basis is feasible, so reaching the limit may add
    padding but never drops an item.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return {}
    # Perturb the demand slightly to avoid degenerate pivots.
    perturbed_demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-6, 2e-6, len(demand)
    )
    basis = _SimplexBasis(perturbed_demand)
    for pattern, exhausted_length in _generate_initial_patterns(perturbed_demand):
        basis.pivot(pattern, basis.row_of[exhausted_length])

    lower_bound = (perturbed_demand * np.arange(capacity + 1)).sum() / capacity
    pivots = 0
    while pivots < _PIVOTS_PER_LENGTH * len(lengths) + _EXTRA_PIVOTS:
        max_value, candidates = _solve_pricing_problem(basis.prices, lengths)
        lower_bound = max(lower_bound, basis.uses.sum() / max_value)
        if (
            basis.uses.sum() <= lower_bound * (1 + tolerance) + slack
            or basis.gain(candidates[0]) <= _EPSILON
        ):
            break
        for pattern in candidates:
            if basis.gain(pattern) > _EPSILON:
                basis.pivot(pattern)
                pivots += 1
    counts = (basis.inverse * demand[lengths]).sum(axis=1)
    return {
        pattern: count
        for pattern, count in zip(basis.patterns, counts)
        if count > _EPSILON
    }


class _SimplexBasis:
    """The basic patterns, their counts and the dual prices. The initial basis packs one item per sequence."""

    def __init__(self, demand: np.ndarray):
        self.lengths = np.flatnonzero(demand)
        self.row_of = np.cumsum(demand > 0) - 1
        self.patterns = [(length,) for length in self.lengths.tolist()]
        self.inverse, self.uses, self.prices = (
            np.eye(len(self.lengths)),
            demand[self.lengths],
            (demand > 0) * 1.0,
        )

    def gain(self, pattern: Pattern) -> float:
        """Return the negated reduced cost of `pattern`: the number of sequences saved per use."""
        return self.prices[list(pattern)].sum() - 1

    def pivot(self, pattern: Pattern, leaving: int | None = None) -> None:
        """Pivot `pattern` into the basis. By default, the minimum ratio test selects the `leaving` row."""
        direction = self.inverse[:, self.row_of[list(pattern)]].sum(axis=1)
        if leaving is None:
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(self.uses[eligible_rows] / direction[eligible_rows])
            ]
        pivot_row = self.inverse[leaving] / direction[leaving]
        step = self.uses[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        for rows in np.array_split(
            affected_rows, 1 + len(affected_rows) // _CACHE_BLOCK_ROWS
        ):
            self.inverse[rows] -= np.outer(direction[rows], pivot_row)
        self.uses -= step * direction
        self.prices[self.lengths] -= self.gain(pattern) * pivot_row
        self.inverse[leaving], self.uses[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )


def _solve_pricing_problem(
    prices: np.ndarray, lengths: np.ndarray
) -> tuple[float, list[Pattern]]:
    """Solve the unbounded knapsack. Return the maximum value and the best pattern containing each top-ranked length."""
    capacity = len(prices) - 1
    best = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        options = best[size - 1 :: -1] + prices[1 : size + 1]
        if options[choice := int(options.argmax())] > 0:
            best[size], last_item[size] = options[choice], choice + 1

    def reconstruct_pattern(length: int) -> Pattern:
        items, free_space = [length], capacity - length
        while item := last_item[free_space]:
            items = items + [item] * bool(prices[item] > 0)
            free_space = free_space - item
        return tuple(sorted(items, reverse=True))

    values = prices[lengths] + best[capacity - lengths]
    top_lengths = lengths[np.argsort(-values, kind="stable")[:_COLUMNS_PER_PRICING]]
    return values.max(), list(
        dict.fromkeys(map(reconstruct_pattern, top_lengths.tolist()))
    )


def _generate_initial_patterns(demand: np.ndarray) -> Iterator[tuple[Pattern, int]]:
    """Yield warm-start patterns that together meet the demand, each with the length whose demand it exhausts."""
    remaining = demand.astype(float)
    while remaining.any():
        pattern = _build_greedy_pattern(np.ceil(remaining))
        lengths, counts = np.unique(pattern, return_counts=True)
        bottleneck = np.argmin(remaining[lengths] / counts)
        remaining[lengths] = np.maximum(
            remaining[lengths] - counts * (remaining[lengths] / counts)[bottleneck],
            _EPSILON,
        )
        remaining[lengths[bottleneck]] = 0
        yield pattern, lengths[bottleneck]


def _build_greedy_pattern(available: np.ndarray) -> Pattern:
    """Fill one sequence by repeatedly adding the longest available item that fits."""
    available, items, free_space = available.copy(), [], len(available) - 1
    while len(feasible_lengths := np.flatnonzero(available[: free_space + 1])):
        items.append(length := int(feasible_lengths[-1]))
        available[length] -= 1
        free_space -= length
    return tuple(items)
