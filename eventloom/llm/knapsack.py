"""Select how many items of each size to take so that their total size matches a budget."""

import numpy as np

# Portion of the budget solved by dynamic programming, whose time and memory grow with this value.
EXACT_SOLVE_BUDGET = 65_536


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many items to select per size, given ascending ``sizes`` and available ``counts``.

    The budget above ``EXACT_SOLVE_BUDGET`` is allocated proportionally, which preserves the size
    distribution. Sizes are processed largest first, so smaller ones absorb earlier rounding errors.
    :func:`solve_bounded_knapsack` fills the remainder.
    """
    selected = np.zeros_like(counts)
    remaining_size = int(sizes @ counts)
    for idx in np.flatnonzero(sizes)[::-1].tolist():
        size, count = int(sizes[idx]), int(counts[idx])
        fraction = max(budget - EXACT_SOLVE_BUDGET, 0) / remaining_size
        selected[idx] = min(int(fraction * count + rng.random()), count, budget // size)
        budget -= size * int(selected[idx])
        remaining_size -= size * count
    return selected + solve_bounded_knapsack(sizes, counts - selected, budget, rng)


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return item counts, bounded by ``counts``, whose total size is closest to ``budget``.

    Ties favour the lower total. Each count is split into bundles of 1, 2, 4 and so on, tried in
    random order. The DP table records the first bundle to reach each total, for backtracking.
    """
    # Totals of twice the budget or more are no closer than an empty selection.
    limit = budget + min(budget, int(sizes.max(initial=0))) + 1
    bundles = [
        (idx, n_items)
        for idx in np.flatnonzero(sizes).tolist()
        for n_items in _binary_split(
            min(int(counts[idx]), (limit - 1) // int(sizes[idx]))
        )
    ]
    reachable = np.zeros(limit, bool)
    backpointers = np.zeros(limit, np.int32)
    reachable[0] = True
    for bundle_idx in rng.permutation(len(bundles)).tolist():
        if reachable[budget]:
            break
        idx, n_items = bundles[bundle_idx]
        weight = n_items * int(sizes[idx])
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    total = int(totals[np.abs(totals - budget).argmin()])
    selected = np.zeros_like(counts)
    while total:
        idx, n_items = bundles[backpointers[total]]
        selected[idx] += n_items
        total -= n_items * int(sizes[idx])
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into powers of two and a remainder whose subset sums cover 0 to ``count``."""
    powers = [1 << exponent for exponent in range((count + 1).bit_length() - 1)]
    return [*powers, count - sum(powers)] if count > sum(powers) else powers
