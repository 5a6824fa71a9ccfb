"""Choose how many documents of each length to select so that their total size meets a budget."""

import numpy as np

_MIN_RESERVE = 1 << 14


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive length to select for ``budget``.

    Most of a large budget is allocated proportionally, which preserves the length distribution.
    At least twice the maximum document length is reserved for ``find_nearest_subset_sum``.
    """
    reserve = max(2 * int(lengths.max(initial=0)), _MIN_RESERVE)
    selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
    return selected + find_nearest_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def find_nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total is nearest to ``budget``, preferring the lower total on a tie.

    Solves a bounded knapsack: each count is split into items of 1, 2, 4, ... documents, which are
    tried in random order until the exact budget is reachable. Stores one number per reachable total.
    """
    items = [
        (length_idx, n_docs)
        for length_idx, (length, count) in enumerate(
            zip(lengths.tolist(), counts.tolist(), strict=True)
        )
        for n_docs in _binary_split(min(count, budget // length + 1))
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_idx in rng.permutation(len(items)):
        if reachable[budget]:
            break
        length_idx, n_docs = items[item_idx]
        weight = n_docs * lengths[length_idx]
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, n_docs = items[backpointers[total]]
        selected[length_idx] += n_docs
        total -= n_docs * lengths[length_idx]
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate at most ``budget``, longest first, carrying rounding remainders forward."""
    total = int(counts @ lengths)
    selected = np.zeros(len(lengths), np.int64)
    cumulative_size = allocated = 0
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(counts[i])
        cumulative_size += length * count
        selected[i] = n_docs = min(
            count, (budget * cumulative_size // total - allocated) // length
        )
        allocated += length * n_docs
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into sizes whose subset sums cover every integer from 0 to ``count``."""
    sizes = [1 << power for power in range((count + 1).bit_length() - 1)]
    return [size for size in (*sizes, count - sum(sizes)) if size]
