"""Exact median imputation and scaling to zero mean and unit population standard deviation.

MLlib's ``Imputer`` uses an approximate lower median, and its ``StandardScaler`` uses the sample
standard deviation. Here all statistics are exact and derived from a single pass of value counts.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    when,
)

from touchline.models.outcome_model import Scaling
from touchline.operators.feature_profile import include_all_features, value_counts
from touchline.operators.ordered import with_running_sums
from touchline.schema import CLASSES
from touchline.sources.scratch import materialize


def feature_statistics(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_missing``, ``median``, and post-imputation ``mean`` and ``deviation`` by feature.

    Constant features have a deviation of 1. Features with no observed values have null statistics.
    """
    stats_df = _compute_statistics(value_counts(train_df, features))
    return include_all_features(stats_df, features).fillna({"n_missing": 0})


def fit_scalings(
    train_df: DataFrame, features: Sequence[str], weight_col: str | None = None
) -> list[Scaling]:
    """Fit imputation and scaling statistics for each feature with at least one observed value."""
    if not features:
        return []
    counts_df = value_counts(train_df, features, repeats=weight_col)
    return _to_scalings(_compute_statistics(counts_df).collect(), features)


def fit_scalings_by_key(
    counts_df: DataFrame, key: str, features: Sequence[str]
) -> dict[Any, list[Scaling]]:
    """Fit scalings as in ``fit_scalings`` for each key, from precomputed ``value_counts``.

    The statistics are collected to the driver, so the number of keys must be bounded.
    """
    stats_by_key = defaultdict(list)
    for row in _compute_statistics(counts_df, [key]).collect():
        stats_by_key[row[key]].append(row)
    return {
        key_value: _to_scalings(rows, features)
        for key_value, rows in stats_by_key.items()
    }


def label_index(classes: Sequence[str] = CLASSES) -> Column:
    """Return the zero-based index of the match result in ``classes``."""
    return (array_position(lit(list(classes)), col("ftr")) - 1).cast("int")


def model_ready_columns(
    scalings: Sequence[Scaling], features: Sequence[str]
) -> list[Column]:
    """Return the standardized ``z_*`` features, ``label_index`` and one-hot label columns."""
    scaled = {scaling.feature: scaling.standardized() for scaling in scalings}
    null_double = lit(None).cast("double")
    return [
        *(scaled.get(name, null_double).alias(f"z_{name}") for name in features),
        label_index().alias("label_index"),
        *(
            (col("ftr") == code).cast("int").alias(f"is_{code.lower()}")
            for code in CLASSES
        ),
    ]


def _compute_statistics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = [*by, "feature"]
    counts_df = materialize(counts_df)
    n, value, n_known, n_missing = map(col, ("n", "value", "n_known", "n_missing"))
    non_null_count = F.sum(when(value.isNotNull(), n))
    # One row per training set and feature.
    totals_df = counts_df.groupBy(*keys).agg(
        non_null_count.alias("n_known"),
        F.sum(when(value.isNull(), n).otherwise(0)).alias("n_missing"),
        (F.sum(n * value) / non_null_count).alias("known_mean"),
    )
    # Nulls sort first, so subtract them from the running count.
    running_count = col("running") - n_missing
    is_middle = (2 * running_count >= n_known) & (2 * (running_count - n) <= n_known)
    stats_df = (
        with_running_sums(counts_df, keys, ["value"], {"running": "n"})
        .join(broadcast(totals_df), keys)
        .groupBy(*totals_df.columns)
        .agg(
            avg(when(is_middle, value)).alias("median"),
            F.sum(n * F.pow(value - col("known_mean"), 2)).alias("known_squares"),
            (count(value) == 1).alias("is_constant"),
        )
    )
    median = col("median")
    is_constant = col("is_constant")
    missing_fraction = n_missing / (n_known + n_missing)
    shift = median - col("known_mean")
    mean = col("known_mean") + missing_fraction * shift
    variance = (
        col("known_squares") / (n_known + n_missing)
        + missing_fraction * (1 - missing_fraction) * shift * shift
    )
    return stats_df.select(
        *keys,
        n_missing,
        median,
        when(is_constant, median).otherwise(mean).alias("mean"),
        when(is_constant, 1.0).otherwise(sqrt(variance)).alias("deviation"),
    )


def _to_scalings(statistics: Iterable[Row], features: Sequence[str]) -> list[Scaling]:
    scalings_by_feature = {
        row.feature: Scaling(row.feature, row.median, row.mean, row.deviation)
        for row in statistics
        if row.median is not None
    }
    return [
        scalings_by_feature[name] for name in features if name in scalings_by_feature
    ]
