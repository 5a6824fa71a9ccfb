"""Row counts from each input block to each output partition in a uniformly random permutation.

The matrix is multivariate hypergeometric (Gustedt, "Efficient sampling of random permutations",
2008). It is sampled by recursively bisecting the blocks, with one seed per split, so each task can
compute its own block's row independently and the full matrix is never materialized.
"""

import math

import numpy as np

# NumPy's samplers reject populations of this size or larger.
_NUMPY_POPULATION_LIMIT = 10**9
_TAIL_STDDEVS = 12


def matrix_row(
    block_index: int, block_sizes: np.ndarray, partition_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return a block's row count per partition. Over all blocks they sum to ``partition_sizes``."""
    start = 0
    end = len(block_sizes)
    counts = partition_sizes
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left_counts = sample_multivariate_hypergeometric(
            counts, int(block_sizes[start:middle].sum()), rng
        )
        if block_index < middle:
            end, counts = middle, left_counts
        else:
            start, counts = middle, counts - left_counts
    return counts


def sample_multivariate_hypergeometric(
    category_sizes: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts without replacement from a population of any size."""
    if len(category_sizes) == 1:
        return np.array([n_draws])
    if category_sizes.sum() < _NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(category_sizes, n_draws)
    left, right = np.array_split(category_sizes, 2)
    n_left = _sample_hypergeometric(int(left.sum()), int(right.sum()), n_draws, rng)
    return np.append(
        sample_multivariate_hypergeometric(left, n_left, rng),
        sample_multivariate_hypergeometric(right, n_draws - n_left, rng),
    )


def _sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample from the PMF truncated around the mean. The omitted tails are below rounding error."""
    mean = n_draws * n_good // (n_good + n_bad)
    half_width = _TAIL_STDDEVS * (math.isqrt(min(mean, n_draws - mean)) + _TAIL_STDDEVS)
    values = np.arange(
        max(0, n_draws - n_bad, mean - half_width),
        min(n_good, n_draws, mean + half_width) + 1,
    )
    k = values[:-1].astype(float)
    ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_weights = np.cumulative_sum(np.log(ratios), include_initial=True)
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(values, p=weights / weights.sum()))
