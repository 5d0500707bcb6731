"""Pack items of a few sizes into equal-capacity bins using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go in one bin. A linear program chooses how often to
use each pattern, and a knapsack subproblem uses its dual prices to generate the next pattern. Runtime
depends on the number of distinct sizes, not on the number of items.
"""

from typing import NamedTuple

import numpy as np

# Stop once no pattern's dual value exceeds 1 + OPTIMALITY_GAP bins. The solution is then within that gap of optimal.
OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9


class Cut(NamedTuple):
    """A pattern and the number of `bins` that use it. Each bin holds `pattern[i]` items of the i-th size."""

    pattern: np.ndarray
    bins: int


def plan_cuts(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> list[Cut]:
    """Return an integer packing with exactly `demands[i]` items of size `sizes[i]`. `sizes` must be ascending."""
    patterns, bin_counts = solve_relaxation(sizes, demands, capacity)
    cuts, remaining = [], demands.copy()

    def add_cut(pattern: np.ndarray, max_bins: int) -> None:
        bins = min(
            max_bins, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if bins > 0:
            cuts.append(Cut(pattern, bins))
            remaining[:] -= pattern * bins

    integer_parts, fractional_parts = np.divmod(bin_counts + _EPSILON, 1)
    for pattern, bins in zip(patterns, integer_parts):
        add_cut(pattern, int(bins))
    for pattern in patterns[np.argsort(-fractional_parts, kind="stable")]:
        add_cut(pattern, 1)
    while remaining.any():
        add_cut(_greedy_pattern(sizes, remaining, capacity), int(remaining.max()))
    return cuts


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that meet the demands with the fewest bins.

    Uses the revised simplex method, starting from one single-size pattern per size. Every iteration is
    feasible, so hitting the iteration limit, which guards against cycling, can only add padding.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ demands
    for _ in range(20 * len(sizes)):
        candidates = _solve_pricing_problem(sizes, basis_inv.sum(axis=0), capacity)
        if (
            candidates @ basis_inv.sum(axis=0)
        ).max() <= 1 + OPTIMALITY_GAP or bin_counts.sum() * capacity <= (
            1 + OPTIMALITY_GAP
        ) * (
            sizes @ demands
        ):
            break
        for _ in sizes:
            values = candidates @ basis_inv.sum(axis=0)
            if values.max() <= 1 + OPTIMALITY_GAP:
                break
            entering = candidates[values.argmax()]
            patterns[_pivot(basis_inv, bin_counts, basis_inv @ entering)] = entering
    return patterns, bin_counts


def _pivot(basis_inv: np.ndarray, bin_counts: np.ndarray, direction: np.ndarray) -> int:
    """Pivot a pattern into the basis in place and return the index of the leaving pattern."""
    eligible = np.flatnonzero(direction > 1e-7)
    leaving = eligible[
        (np.maximum(bin_counts[eligible], _EPSILON) / direction[eligible]).argmin()
    ]
    step = bin_counts[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    bin_counts -= step * direction
    basis_inv -= np.outer(direction, pivot_row)
    bin_counts[leaving], basis_inv[leaving] = step, pivot_row
    return leaving


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern containing it, using a dynamic programming knapsack."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        residuals = subcapacity - sizes[sizes <= subcapacity]
        values = best_values[residuals] + prices[: len(residuals)]
        best = values.argmax()
        if values[best] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                values[best],
                best_patterns[residuals[best]],
            )
            best_patterns[subcapacity, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily fill one bin, largest size first, from the demand remaining after rounding."""
    pattern = np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(remaining)[::-1]:
        pattern[i] = min(remaining[i], capacity // sizes[i])
        capacity -= pattern[i] * sizes[i]
    return pattern
