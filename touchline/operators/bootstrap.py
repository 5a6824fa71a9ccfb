"""Bootstrap confidence intervals for held-out metrics, computed in a single pass over the matches.

All the metrics are ratios of sums. Matches are hashed into a fixed number of buckets, Spark sums
each bucket, and whole buckets are resampled. Buckets are independent samples just as matches are,
so this gives the same variance as resampling matches, at a cost independent of the match count.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from touchline.functions.metrics import class_counts
from touchline.schema import CLASSES, ROW_ID
from touchline.sources.tables import create_small_dataframe

_BAGS = 4096
_CLASS_COUNTS = ("support", "predicted", "hits")
_SCHEMA = "metric string, estimate double, lower_bound double, upper_bound double"


def metric_intervals(
    scored_df: DataFrame,
    id_cols: Sequence[str] = ROW_ID,
    confidence_level: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute accuracy, macro F1, log loss and ``loss_ratio`` with reproducible intervals.

    Besides ``true_ftr`` and ``pred_ftr``, each match needs its ``loss`` and another model's
    ``baseline_loss``. ``loss_ratio`` is total loss over total baseline loss, with both computed on
    the same resamples.
    """
    agg_exprs = [
        F.count("*").alias("n"),
        _exact_sum("loss"),
        _exact_sum("baseline_loss"),
    ]
    for code in CLASSES:
        counts = zip(_CLASS_COUNTS, class_counts(code), strict=True)
        agg_exprs += [count.alias(f"{name}_{code}") for name, count in counts]
    bucket = pmod(xxhash64(lit(seed), *id_cols), lit(_BAGS)).alias("bag")
    bucket_df = scored_df.groupBy(bucket).agg(*agg_exprs)
    buckets = np.array(sorted(bucket_df.collect()), dtype=float)
    if not len(buckets):
        raise ValueError("there are no matches to resample")

    rng = np.random.default_rng(seed)
    resamples = (
        buckets[rng.integers(len(buckets), size=len(buckets))].sum(axis=0)
        for _ in range(num_resamples)
    )
    distributions = _compute_metrics(
        dict(zip(bucket_df.columns, np.column_stack(list(resamples)), strict=True))
    )
    estimates = _compute_metrics(
        dict(zip(bucket_df.columns, buckets.sum(axis=0), strict=True))
    )
    quantile_levels = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    rows = [
        (
            name,
            float(estimate),
            *np.quantile(distributions[name], quantile_levels).tolist(),
        )
        for name, estimate in estimates.items()
    ]
    return create_small_dataframe(scored_df.sparkSession, rows, _SCHEMA)


def _exact_sum(name: str) -> Column:
    """Sum a column as decimals, because a floating-point sum would depend on row order."""
    return F.sum(col(name).cast("decimal(24,22)")).cast("double").alias(name)


def _compute_metrics(totals: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    support, predicted, true_positives = (
        np.array([totals[f"{name}_{code}"] for code in CLASSES])
        for name in _CLASS_COUNTS
    )
    occurrences = support + predicted
    f1_scores = 2 * true_positives / np.maximum(occurrences, 1)
    return {
        "accuracy": true_positives.sum(axis=0) / totals["n"],
        "f1_macro": f1_scores.sum(axis=0) / (occurrences > 0).sum(axis=0),
        "log_loss": totals["loss"] / totals["n"],
        "loss_ratio": totals["loss"] / totals["baseline_loss"],
    }
