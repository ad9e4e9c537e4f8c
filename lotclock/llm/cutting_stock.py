"""Bin packing from a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP (Gilmore and Gomory 1961)
chooses how often to use each configuration to cover the demand with the fewest bins. It is solved
with multiplicative weights: a length's price decays exponentially as its demand is covered, and a
knapsack subproblem finds the highest-value configurations at those prices. The running time
depends only on the bin capacity, not on the number of items.
"""

from collections import Counter

import numpy as np

# The lengths in one bin, longest first.
Configuration = tuple[int, ...]
# ``(eta, step)`` pairs. Slow price decay suits demands that can fill every bin; faster decay
# suits demands in which some complementary lengths are scarce.
SCHEDULES = ((0.1, 0.25), (3.0, 0.05), (30.0, 0.01))
# Stop early once the bin count is within this relative gap of the lower bound.
TOLERANCE = 1e-4


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the optimal value for each capacity, and one length from each optimal solution.

    ``prices`` is indexed by length, and lengths may be reused (unbounded knapsack). A choice of 0
    means that no length is selected.
    """
    values = np.zeros(len(prices))
    choices = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[1 : capacity + 1] + values[capacity - 1 :: -1]
        best = int(candidates.argmax())
        improved = candidates[best] > values[capacity - 1]
        values[capacity] = candidates[best]
        choices[capacity] = best + 1 if improved else choices[capacity - 1]
    return values, choices


def _best_configuration_for_length(length: int, choices: list[int]) -> Configuration:
    """Return the highest-value configuration that contains ``length``."""
    lengths = [length]
    remaining = len(choices) - 1 - length
    while choices[remaining]:
        lengths.append(choices[remaining])
        remaining -= choices[remaining]
    return tuple(sorted(lengths, reverse=True))


def solve_lp_relaxation(
    demand: np.ndarray, eta: float, step: float, n_rounds: int = 300
) -> dict[Configuration, float]:
    """Return the fractional usage of each configuration, without exceeding ``demand``.

    Each round solves one knapsack at the current prices and finds the best configuration for each
    length. If that configuration is still near-optimal, its usage increases until it covers another
    ``step`` of some length's demand. A length's price is its size times
    ``exp(-eta * fraction covered)``, or 0 once it is fully covered.
    """
    sizes = np.arange(len(demand))
    required = np.maximum(demand, 1).tolist()
    unmet = demand.astype(float).tolist()
    usage = Counter()
    prices = np.where(demand > 0, sizes, 0.0).tolist()
    for _ in range(n_rounds):
        round_prices = np.array(prices)
        if not round_prices.any():
            break
        values, choices = solve_knapsack(round_prices)
        value_by_length = np.where(round_prices > 0, round_prices + values[::-1], 0)
        threshold = values[-1] * np.exp(-eta * step)
        for length in np.flatnonzero(value_by_length > threshold)[::-1].tolist():
            configuration = _best_configuration_for_length(length, choices)
            counts = Counter(configuration).items()
            if sum(prices[size] * n for size, n in counts) <= threshold:
                continue
            uses = min(
                min(step * required[size], unmet[size]) / n for size, n in counts
            )
            usage[configuration] += uses
            for size, n in counts:
                unmet[size] -= uses * n
                prices[size] *= np.exp(-eta * uses * n / required[size]) * (
                    unmet[size] > 1e-9
                )
    return usage


def best_fit_decreasing(bins: Counter, demand: np.ndarray) -> Counter:
    """Place each item of ``demand``, longest first, in the fullest bin it fits, or in a new bin."""
    capacity = len(demand) - 1
    bins_by_space = [Counter() for _ in range(capacity + 1)]
    for configuration, count in bins.items():
        bins_by_space[capacity - sum(configuration)][configuration] += count
    bins_by_space[capacity][()] = int(demand.sum())
    for length in range(capacity, 0, -1):
        unmet = int(demand[length])
        while unmet:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            configuration, count = bins_by_space[space].popitem()
            items_per_bin = min(space // length, unmet)
            n_bins = min(count, unmet // items_per_bin)
            if n_bins < count:
                bins_by_space[space][configuration] = count - n_bins
            extended = tuple(
                sorted(configuration + (length,) * items_per_bin, reverse=True)
            )
            bins_by_space[space - items_per_bin * length][extended] += n_bins
            unmet -= n_bins * items_per_bin
    return Counter(
        {
            key: count
            for group in bins_by_space[:capacity]
            for key, count in group.items()
        }
    )


def round_solution(usage: dict[Configuration, float], demand: np.ndarray) -> Counter:
    """Round a fractional solution to integer bin counts that cover ``demand`` exactly.

    Usage is rounded down, then up in order of largest remainder while enough items remain. The few
    leftover items are placed with best-fit decreasing.
    """
    bins, unmet = Counter(), demand.copy()
    by_remainder = sorted(usage, key=lambda configuration: -(usage[configuration] % 1))
    for configuration, uses in [
        *usage.items(),
        *((config, 1) for config in by_remainder),
    ]:
        lengths, counts = np.unique(configuration, return_counts=True)
        n_bins = min(int(uses), int((unmet[lengths] // counts).min()))
        bins[configuration] += n_bins
        unmet[lengths] -= n_bins * counts
    return best_fit_decreasing(+bins, unmet)


def plan_bins(demand: np.ndarray) -> Counter:
    """Return the bin count per configuration. ``demand`` counts items by length, 0 to capacity."""
    capacity = len(demand) - 1
    lower_bound = -(-int(demand @ np.arange(capacity + 1)) // capacity)
    plans = []
    for eta, step in SCHEDULES:
        plans.append(round_solution(solve_lp_relaxation(demand, eta, step), demand))
        if plans[-1].total() <= lower_bound * (1 + TOLERANCE):
            break
    return min(plans, key=Counter.total)
