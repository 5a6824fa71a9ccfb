"""Match outcome probabilities, modelling each team's goals as independent Poisson variables."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from touchline.functions.columns import ColumnOrName
from touchline.schema import PROBABILITY_COLUMNS

# Probability mass beyond this many standard deviations from the mean is below rounding error.
_TAIL_STDDEVS = 12
# The upset probability is at most exp(-(sqrt(a) - sqrt(b))**2), which underflows to 0 once the
# gap between the square roots reaches this threshold.
_CERTAIN_WIN_GAP = 28


def result_probabilities(home_mean: ColumnOrName, away_mean: ColumnOrName) -> Column:
    """Compute a ``PROBABILITY_COLUMNS`` struct from mean goals, or null if either mean is null."""

    @arrow_udf(", ".join(f"{name} double" for name in PROBABILITY_COLUMNS))
    def poisson_udf(home_means: pa.Array, away_means: pa.Array) -> pa.Array:
        mean_pairs = zip(home_means.to_pylist(), away_means.to_pylist(), strict=True)
        probabilities = [
            None if None in pair else _compute_outcome_probabilities(*pair)
            for pair in mean_pairs
        ]
        return pa.array(
            probabilities, pa.struct(dict.fromkeys(PROBABILITY_COLUMNS, pa.float64()))
        )

    return poisson_udf(home_mean, away_mean)


def _compute_outcome_probabilities(
    home_mean: float, away_mean: float
) -> tuple[float, float, float]:
    if abs(math.sqrt(home_mean) - math.sqrt(away_mean)) >= _CERTAIN_WIN_GAP:
        return float(away_mean > home_mean), 0.0, float(home_mean > away_mean)
    tail_width = _TAIL_STDDEVS * (math.sqrt(max(home_mean, away_mean)) + 2)
    goals = np.arange(
        int(max(min(home_mean, away_mean) - tail_width, 0)),
        max(home_mean, away_mean) + tail_width,
    )
    home_pmf = _poisson_pmf(home_mean, goals)
    away_pmf = _poisson_pmf(away_mean, goals)
    away_win = away_pmf[1:] @ home_pmf.cumsum()[:-1]
    home_win = home_pmf[1:] @ away_pmf.cumsum()[:-1]
    return away_win, home_pmf @ away_pmf, home_win


def _poisson_pmf(mean: float, goals: np.ndarray) -> np.ndarray:
    if mean == 0:
        return (goals == 0).astype(float)
    log_weights = np.cumulative_sum(np.log(mean / goals[1:]), include_initial=True)
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()
