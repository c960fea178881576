"""Solve a cutting-stock problem using column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so the cost depends on the capacity and not on the corpus size.
"""

from typing import NamedTuple

import numpy as np

# Column generation stops once the linear program is provably within this relative optimality gap.
GAP = 2e-4
# A guard against cycling. Stopping early only costs padding: the plan still places every item.
MAX_PIVOTS_PER_SIZE = 40


class Pattern(NamedTuple):
    """A cutting pattern: the number of ``items`` of each size, and the number of ``bins`` using it."""

    items: dict[int, int]
    bins: int


def plan_cuts(demand: dict[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that exactly satisfy ``demand``, the number of items of each size."""
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    if sizes[0] > capacity or sizes[-1] < 1:
        raise ValueError(f"sizes must be from 1 to {capacity}")
    remaining = np.array([demand[size] for size in sizes])
    patterns = []

    def add_pattern(column: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(column)
        bins = int(min(max_bins, (remaining[nonzero] // column[nonzero]).min()))
        if bins > 0:
            remaining[nonzero] -= bins * column[nonzero]
            patterns.append(
                Pattern(
                    dict(zip(sizes[nonzero].tolist(), column[nonzero].tolist())), bins
                )
            )

    for column, bins in zip(*solve_lp_relaxation(sizes, remaining, capacity)):
        add_pattern(column, bins)
    # Rounding down leaves less than one bin per size. Pack the remainder greedily, largest first.
    while remaining.any():
        column, free_capacity = np.zeros_like(remaining), capacity
        for i in np.flatnonzero(remaining):
            column[i] = min(remaining[i], free_capacity // sizes[i])
            free_capacity -= column[i] * sizes[i]
        add_pattern(column, np.inf)
    return patterns


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional bin counts, using the revised simplex method."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to avoid degenerate pivots.
    bins = inverse @ (demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes)))
    lower_bound = demand @ sizes / capacity
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        column, pattern_value = find_best_pattern(sizes, inverse.sum(axis=0), capacity)
        lower_bound = max(lower_bound, bins.sum() / pattern_value)
        if bins.sum() <= lower_bound * (1 + GAP):
            break
        nonzero = np.flatnonzero(column)
        direction = inverse[:, nonzero] @ column[nonzero]
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(bins[candidates] / direction[candidates])]
        step = bins[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        bins = np.maximum(bins - step * direction, 0)
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], bins[leaving], inverse[leaving] = column, step, pivot_row
    return basis, bins


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem for one bin and return the best pattern and its value."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(sizes).tolist():
        size = int(sizes[item])
        price = float(prices[item])
        if price <= best_value[size] + 1e-12:
            continue
        # Binary decomposition: trying 1, 2, 4, ... copies in turn covers every item count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            last_item[size:][candidate_value > best_value[size:]] = item
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    column = np.zeros_like(sizes)
    free_capacity = capacity
    while (item := last_item[free_capacity]) >= 0:
        column[item] += 1
        free_capacity -= sizes[item]
    return column, float(best_value[capacity])
