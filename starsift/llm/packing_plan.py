"""Plan sequence packing from a length histogram, independent of the number of sequences.

The method is non-negative least-squares histogram packing (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021).
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The sequence lengths packed into one window, and the number of windows packed that way.
PackingStrategy = tuple[tuple[int, ...], int]


def plan_windows(histogram: np.ndarray, max_depth: int) -> list[PackingStrategy]:
    """Return strategies that pack exactly ``histogram[size]`` sequences of each size >= 1.

    The window capacity is ``len(histogram) - 1``. Repeat counts are fitted to the histogram over
    all combinations of at most ``max_depth`` sequences that fill a window exactly. The rounded
    counts are capped by the available sequences, and the remainder is packed greedily.
    """
    capacity = len(histogram) - 1
    combinations = np.array(list(enumerate_exact_fits(capacity, max_depth, capacity)))
    repeat_counts = np.rint(solve_repeat_counts(combinations, histogram)).astype(
        np.int64
    )
    remaining = histogram.astype(np.int64)
    strategies = []

    def add_strategy(sizes: list[int], max_count: int) -> None:
        count = min(
            max_count, *(remaining[size] // n for size, n in Counter(sizes).items())
        )
        if count:
            np.subtract.at(remaining, sizes, count)
            strategies.append((tuple(sizes), int(count)))

    for idx in np.flatnonzero(repeat_counts):
        add_strategy(
            [size for size in combinations[idx].tolist() if size], repeat_counts[idx]
        )
    while remaining.any():
        add_strategy(_fill_window_greedily(remaining), remaining.sum())
    return strategies


def enumerate_exact_fits(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` sizes that sum to ``capacity``.

    Each size is at most ``max_size``; 0 marks an unused slot.
    """
    if depth == 0:
        yield ()
        return
    for size in range(min(capacity, max_size), -(-capacity // depth) - 1, -1):
        for rest in enumerate_exact_fits(capacity - size, depth - 1, size):
            yield size, *rest


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit a repeat count per combination to the histogram by non-negative least squares.

    The Lawson-Hanson active-set method selects no more combinations than there are sizes, which
    keeps the rounding error small.
    """
    scale = max(histogram.max(), 1)
    target = histogram[1:] / scale
    active = np.zeros(0, int)
    weights = np.zeros(0)
    matrix = np.zeros((len(target), 0))
    for _ in range(10 * len(histogram)):
        gains = np.append(0, target - matrix @ weights)[combinations.T].sum(axis=0)
        gains[active] = 0
        best_idx = gains.argmax()
        if gains[best_idx] < 1e-9:
            break
        size_counts = np.bincount(combinations[best_idx], minlength=len(histogram))[1:]
        active = np.append(active, best_idx)
        weights = np.append(weights, 0)
        matrix = np.column_stack([matrix, size_counts])
        while (
            solution := np.linalg.solve(matrix.T @ matrix, matrix.T @ target)
        ).min() < 0:
            # Step towards the unconstrained solution and drop the first weight to reach zero.
            negative_idx = np.flatnonzero(solution < 0)
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - solution[negative_idx]
            )
            weights = weights + step_sizes.min() * (solution - weights)
            keep_mask = np.arange(len(active)) != negative_idx[step_sizes.argmin()]
            active = active[keep_mask]
            weights = weights[keep_mask]
            matrix = matrix[:, keep_mask]
        weights = solution
    repeat_counts = np.zeros(len(combinations))
    repeat_counts[active] = weights * scale
    return repeat_counts


def _fill_window_greedily(remaining: np.ndarray) -> list[int]:
    sizes, free_capacity = [], len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1].tolist():
        count = min(remaining[size], free_capacity // size)
        sizes += [size] * count
        free_capacity -= size * count
    return sizes
