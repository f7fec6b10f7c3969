"""Cutting-stock solver for a size histogram, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go in one bin. The linear program chooses how often
to use each pattern; its size depends on the bin capacity, not on the number of items.
"""

import numpy as np

EPSILON = 1e-7
# Every basis is a feasible plan, so hitting this limit can only add padding.
MAX_PRICING_ROUNDS = 2000
PIVOTS_PER_PRICING = 16

PackingPlan = list[tuple[dict[int, int], int]]


def plan_bins(demand: dict[int, int], capacity: int, gap: float = 5e-4) -> PackingPlan:
    """Return patterns `{size: count}` and their repeat counts, which exactly cover the demand.

    The LP relaxation is solved to within a relative optimality gap of `gap`, or half a bin. Its
    repeat counts are rounded down, and the few remaining items are packed greedily, largest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    plan = []

    def add_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        nonzero = np.flatnonzero(pattern)
        if repeats := int(
            min(max_repeats, (remaining[nonzero] // pattern[nonzero]).min())
        ):
            remaining[nonzero] -= repeats * pattern[nonzero]
            plan.append(
                (dict(zip(sizes[nonzero].tolist(), pattern[nonzero].tolist())), repeats)
            )

    patterns, repeats = solve_relaxation(sizes, remaining, capacity, gap)
    for pattern, n_repeats in zip(patterns, np.floor(repeats + 1e-3)):
        add_pattern(pattern, n_repeats)
    while remaining.any():
        add_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional repeats that meet demand in the fewest bins.

    Uses the revised simplex method, starting from a greedy solution. A knapsack subproblem over
    the dual prices generates the candidate patterns to enter the basis.
    """
    basis = _Basis(len(sizes))
    # Perturb the demand slightly and unevenly to prevent cycling among degenerate solutions.
    remaining = demand + np.linspace(1e-5, 2e-5, len(sizes))
    # Repeat each greedy pattern until a size is exhausted, then pivot it into that size's row.
    for _ in sizes:
        pattern = _build_greedy_pattern(
            sizes, np.ceil(remaining).astype(np.int64), capacity
        )
        pivot = _find_limiting_index(remaining, pattern)
        basis.put(pattern, pivot, pattern)
        basis.repeats[pivot] = remaining[pivot] / pattern[pivot]
        remaining = np.maximum(
            remaining - basis.repeats[pivot] * pattern, EPSILON * (remaining > 0)
        )
        remaining[pivot] = 0

    lower_bound = demand @ sizes / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = find_best_patterns(sizes, basis.prices(), capacity).astype(float)
        n_bins = basis.repeats.sum()
        norms = np.sqrt((candidates**2).sum(axis=1))
        lower_bound = max(
            lower_bound, n_bins / _matvec(candidates, basis.prices()).max()
        )
        if n_bins - lower_bound <= max(0.5, gap * lower_bound):
            break
        for _ in range(PIVOTS_PER_PRICING):
            gains = (_matvec(candidates, basis.prices()) - 1) / norms
            if gains.max() <= EPSILON:
                break
            basis.enter(candidates[gains.argmax()])
    return basis.patterns, basis.repeats


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern containing at least one item of that size.

    `sizes` must be ascending. A single unbounded-knapsack table gives the best way to fill the
    capacity that remains after placing that item.
    """
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity + 1):
        totals = (
            prices[: n_fitting[space]] + best_value[space - sizes[: n_fitting[space]]]
        )
        best_index = totals.argmax()
        if totals[best_index] > 0:
            best_value[space], choice[space] = totals[best_index], best_index

    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(choice[free_space] >= 0)):
        chosen = choice[free_space[unfilled]]
        patterns[unfilled, chosen] += 1
        free_space[unfilled] -= sizes[chosen]
    return patterns


class _Basis:
    """A simplex basis: its patterns (one per row), their repeat counts and the basis inverse."""

    def __init__(self, n_sizes: int):
        self.patterns = np.eye(n_sizes, dtype=np.int64)
        self.repeats = np.zeros(n_sizes)
        self._inverse = np.eye(n_sizes)

    def prices(self) -> np.ndarray:
        """Return the dual prices: the marginal cost, in bins, of one more item of each size."""
        return self._inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> None:
        """Pivot a pattern into the basis, choosing the leaving pattern by minimum ratio test."""
        nonzero = np.flatnonzero(pattern)
        direction = _matvec(self._inverse[:, nonzero], pattern[nonzero])
        pivot = _find_limiting_index(self.repeats, direction)
        step = self.repeats[pivot] / direction[pivot]
        self.repeats = np.maximum(self.repeats - step * direction, 0)
        self.repeats[pivot] = step
        self.put(pattern, pivot, direction)

    def put(self, pattern: np.ndarray, pivot: int, direction: np.ndarray) -> None:
        """Replace the pattern at `pivot`. `direction` is the new pattern in the current basis."""
        pivot_row = self._inverse[pivot] / direction[pivot]
        affected_rows = np.flatnonzero(np.abs(direction) > EPSILON**2)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.patterns[pivot], self._inverse[pivot] = pattern, pivot_row


def _find_limiting_index(supply: np.ndarray, usage: np.ndarray) -> int:
    positive = np.flatnonzero(usage > EPSILON)
    return positive[np.argmin(supply[positive] / usage[positive])]


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply without BLAS, whose threads can stall for minutes on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for index in np.flatnonzero(remaining)[::-1]:
        pattern[index] = min(remaining[index], capacity // sizes[index])
        capacity -= pattern[index] * sizes[index]
    return pattern
