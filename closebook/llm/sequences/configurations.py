"""Minimize the number of sequences for a few piece sizes using column generation (Gilmore and Gomory, 1961).

A *configuration* specifies how many pieces of each size share a sequence. The simplex basis holds one configuration
per size, and a knapsack over the dual prices selects the entering one, which avoids enumerating all configurations.
"""

import numpy as np

# Relative optimality gap, reached once no configuration has a total dual price above 1 plus this tolerance.
_TOLERANCE = 1e-6
_MIN_PIVOT = 1e-9


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations, one per row, and the usage counts needed to pack ``demands`` pieces of ``sizes``.

    This solves the LP relaxation: the counts are fractional and their sum is minimal.
    """
    basis = np.diag(capacity // sizes)
    # Equal demands cause ties that can make the simplex method cycle. Perturb them unevenly to break the ties.
    perturbed_demands = demands * (
        1 + _TOLERANCE * np.sqrt(np.arange(2, len(sizes) + 2)) / (len(sizes) + 1)
    )
    while True:
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=1)
        entering = _solve_pricing_problem(sizes, dual_prices, capacity)
        if entering @ dual_prices <= 1 + _TOLERANCE:
            return basis, np.maximum(demands @ inverse, 0)
        direction = entering @ inverse
        candidates = np.flatnonzero(direction > _MIN_PIVOT)
        basis[
            candidates[
                np.argmin(
                    (perturbed_demands @ inverse)[candidates] / direction[candidates]
                )
            ]
        ] = entering


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the configuration with the highest total dual price."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), dual_prices.tolist(), strict=True):
        while size <= capacity and price > 0:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price

    configuration = np.zeros_like(sizes)
    free_space = capacity
    while best_value[free_space] > 0:
        candidates = np.flatnonzero(sizes <= free_space)
        chosen = candidates[
            np.argmax(
                best_value[free_space - sizes[candidates]] + dual_prices[candidates]
            )
        ]
        configuration[chosen] += 1
        free_space -= sizes[chosen]
    return configuration
