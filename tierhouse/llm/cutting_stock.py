"""The cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so the problem size depends on the capacity and not on the corpus size.
"""

from __future__ import annotations

import numpy as np

# The solver stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-4
# Every basis is a feasible solution, so stopping after this many pricing rounds can only cost extra padding.
MAX_PRICING_ROUNDS = 60
EPSILON = 1e-9


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending lengths up into at most ``classes`` buckets, greedily merging to add the least padding."""
    widths, demand = lengths.copy(), counts.copy()
    while len(widths) > classes:
        merge_index = np.argmin(demand[:-1] * np.diff(widths))
        demand[merge_index + 1] += demand[merge_index]
        widths = np.delete(widths, merge_index)
        demand = np.delete(demand, merge_index)
    return widths, demand


def price_patterns(
    widths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the knapsack pricing subproblem by dynamic programming over the remaining capacity.

    Row *i* of the result is the highest-value pattern that contains width *i*.
    """
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for remaining_capacity in range(widths[0], capacity + 1):
        num_fitting = np.searchsorted(widths, remaining_capacity, "right")
        candidate_values = (
            value[remaining_capacity - widths[:num_fitting]] + dual_prices[:num_fitting]
        )
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            value[remaining_capacity], choice[remaining_capacity] = (
                candidate_values[best],
                best,
            )

    patterns = np.eye(len(widths), dtype=np.int64)
    remaining_capacity = capacity - widths
    while len(active_rows := np.flatnonzero(choice[remaining_capacity] >= 0)):
        selected = choice[remaining_capacity[active_rows]]
        patterns[active_rows, selected] += 1
        remaining_capacity[active_rows] -= widths[selected]
    return patterns


def build_greedy_pattern(
    widths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by packing as many available items of each width as fit, longest first."""
    pattern = np.zeros_like(widths)
    remaining_capacity = capacity
    for index in np.flatnonzero(available)[::-1]:
        pattern[index] = min(available[index], remaining_capacity // widths[index])
        remaining_capacity -= pattern[index] * widths[index]
    return pattern


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector without BLAS, whose threads can deadlock after PySpark forks the process."""
    return np.einsum("ij,j", matrix, vector)


def _pivot(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place for the entering column that replaces column ``leaving``."""
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    inverse[leaving] = pivot_row


def build_initial_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial feasible basis, its inverse and the usage of each pattern.

    Pattern *i* is used until the demand for width *i* is met.
    """
    basis = np.eye(len(widths), dtype=np.int64)
    inverse = np.eye(len(widths))
    usage = np.zeros(len(widths))
    remaining_demand = demand.astype(float)
    is_active = np.ones(len(widths), bool)
    for _ in widths:
        pattern = build_greedy_pattern(widths, is_active * capacity, capacity)
        ratios = np.where(
            pattern > 0, remaining_demand / np.maximum(pattern, 1), np.inf
        )
        leaving = ratios.argmin()
        basis[leaving], usage[leaving], is_active[leaving] = (
            pattern,
            ratios[leaving],
            False,
        )
        remaining_demand = np.maximum(remaining_demand - usage[leaving] * pattern, 0)
        _pivot(inverse, _matvec(inverse, pattern), leaving)
    return basis, inverse, usage


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns and fractional usages that meet demand with the fewest bins.

    Uses the revised simplex method, with a knapsack subproblem generating new columns from the dual prices.
    """
    basis, inverse, usage = build_initial_basis(widths, demand, capacity)
    lower_bound = widths @ demand / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        dual_prices = inverse.sum(axis=0)
        columns = price_patterns(widths, dual_prices, capacity).astype(float)
        lower_bound = max(
            lower_bound, usage.sum() / _matvec(columns, dual_prices).max()
        )
        if usage.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in widths:
            # Normalize by item count, since patterns of many short items exhaust their demand quickly and save little.
            gains = (_matvec(columns, inverse.sum(axis=0)) - 1) / columns.sum(axis=1)
            if gains.max() <= EPSILON:
                break
            entering = columns[gains.argmax()]
            direction = _matvec(inverse, entering)
            leaving = np.where(
                direction > EPSILON, usage / np.maximum(direction, EPSILON), np.inf
            ).argmin()
            step = usage[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            basis[leaving], usage[leaving] = entering, step
            _pivot(inverse, direction, leaving)
    return basis, usage


def plan_patterns(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and their integer counts that meet the demand exactly.

    The LP solution is rounded down, and the remainder (less than one copy of each pattern) is packed longest first.
    """
    plan, remaining_demand = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_copies: float) -> None:
        copies = int(
            min(
                max_copies,
                (remaining_demand[pattern > 0] // pattern[pattern > 0]).min(),
            )
        )
        if copies:
            plan.append((pattern, copies))
            remaining_demand[:] -= copies * pattern

    if len(widths):
        for pattern, usage in zip(*solve_relaxation(widths, demand, capacity)):
            add_pattern(pattern, usage + EPSILON)
    while remaining_demand.any():
        add_pattern(build_greedy_pattern(widths, remaining_demand, capacity), np.inf)
    return plan
