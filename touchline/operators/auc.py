"""Ranking metrics for predicted probabilities: one-vs-rest ROC AUC and average precision.

Tied scores get half credit in the ROC AUC, which is null if there are no positives or no negatives.
Average precision is the uninterpolated step sum, and is 0 if there are no positives.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    monotonically_increasing_id,
    try_divide,
    when,
    zeroifnull,
)

from touchline import settings
from touchline.functions.probabilities import explode_one_vs_rest
from touchline.operators.ordered import with_running_sums
from touchline.operators.skew import (
    HOT_KEY_MIN_SAMPLES,
    collect_sample,
    has_key_hash,
    key_hash,
)
from touchline.schema import CLASSES, PROBABILITY_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_small_dataframe

_CUMULATIVE_COUNTS = {"tp": "positives", "fp": "negatives"}
_MATCHES_PER_TASK = 250_000
_HASH_COLUMN = "_hash"


def class_auc(
    scored_df: DataFrame, by: Sequence[str] = (), n_stored: int | None = None
) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each class within each group.

    With ``by``, ``scored_df`` is read more than once, so materialize it first if it is expensive.
    Without ``by``, it is materialized and counted here. If it is already materialized, pass its
    row count as ``n_stored`` to skip that step.
    """
    levels_df = (
        _levels_by_group(scored_df, by)
        if by
        else _exact_levels(scored_df, by, n_stored)
    )
    return _include_all_classes(
        levels_df.groupBy(*by, "class_name").agg(*_auc_aggregates()), by
    )


def macro_auc(per_class_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Macro-average the output of ``class_auc``. ROC AUC is null if undefined for any class."""
    is_defined = F.count("roc_auc") == len(CLASSES)
    return per_class_df.groupBy(*by).agg(
        when(is_defined, avg("roc_auc")).alias("roc_auc_ovr_macro"),
        avg("average_precision").alias("pr_auc_ovr_macro"),
    )


def approx_class_auc(
    scored_df: DataFrame,
    roc_error: float = 0.002,
    precision_error: float = 0.005,
    bins: int = 8192,
) -> DataFrame:
    """Approximate ``class_auc`` from a score histogram, within the given absolute errors.

    Only the histogram is shuffled. Error bounds come from the best- and worst-case ordering of
    scores within each bin. Falls back to the exact computation if a bound exceeds its tolerance.
    """
    positives = col("positives").cast("double")
    negatives = col("negatives")
    tp, fp = col("tp"), col("fp")
    is_ambiguous = (col("lowest") < col("highest")) & (positives > 0)
    max_precision = tp / (tp + fp - negatives)
    min_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    ambiguous_pairs = F.sum(when(is_ambiguous, positives * negatives))
    precision_error_bound = F.sum(
        when(is_ambiguous, positives * (max_precision - min_precision))
    )
    is_too_coarse = (
        ambiguous_pairs / 2 > roc_error * F.sum(positives) * F.sum(negatives)
    ) | (precision_error_bound > precision_error * F.sum(positives))
    histogram_df = _level_counts(
        _to_one_vs_rest(scored_df, ()), (), floor(col("proba") * bins)
    )
    levels_df = _ranked_levels(histogram_df, (), len(CLASSES) * (bins + 1))
    estimates_df = levels_df.groupBy("class_name").agg(
        *_auc_aggregates(), is_too_coarse.alias("is_too_coarse")
    )
    if estimates_df.filter("is_too_coarse").isEmpty():
        return _include_all_classes(estimates_df.drop("is_too_coarse"), ())
    return class_auc(scored_df)


def _levels_by_group(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``_ranked_levels`` on exact scores, using one shuffle for all non-skewed groups.

    Scores rarely repeat within a group, so the match rows are much less data to shuffle than the
    per-level counts.
    """
    hot_key_hashes = _find_hot_key_hashes(scored_df, by)
    is_hot_key = has_key_hash(by, hot_key_hashes)
    score = col("proba")
    n_tasks = settings.n_tasks(
        scored_df.sparkSession, scored_df.count(), _MATCHES_PER_TASK
    )
    non_skewed_df = scored_df.filter(~is_hot_key).repartition(n_tasks, *by)
    counts_df = _level_counts(_to_one_vs_rest(non_skewed_df, by), by, score)
    score_window = Window.partitionBy(*by, "class_name").orderBy(-col("level"))
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels_df = counts_df.withColumns(
        {
            name: F.sum(source).over(running_window)
            for name, source in _CUMULATIVE_COUNTS.items()
        }
    )
    if not hot_key_hashes:
        return levels_df
    return levels_df.unionByName(_exact_levels(scored_df.filter(is_hot_key), by))


def _exact_levels(
    scored_df: DataFrame, by: Sequence[str], n_stored: int | None = None
) -> DataFrame:
    """Compute ``_ranked_levels`` on exact scores, scaling the task count with the input size.

    Most scores are unique, so map-side aggregation would hold a task's entire input in memory.
    Only hot keys are pre-aggregated; other scores are counted after the shuffle.
    """
    if n_stored is None:
        scored_df = materialize(
            scored_df.select(*dict.fromkeys([*by, "true_ftr", *PROBABILITY_COLUMNS]))
        )
        n_stored = scored_df.count()
    ovr_df = _to_one_vs_rest(scored_df, by)
    n_ovr_rows = len(CLASSES) * n_stored
    keys = [*by, "class_name", "proba"]
    score = col("proba")
    is_hot_key = has_key_hash(keys, _find_hot_key_hashes(ovr_df, keys, n_ovr_rows))
    n_tasks = settings.get_num_sort_tasks(scored_df.sparkSession, n_ovr_rows)
    # Spark normalizes double grouping keys, so partitioning by the score would shuffle twice.
    partitioned_df = (
        ovr_df.filter(~is_hot_key)
        .withColumn(_HASH_COLUMN, key_hash(keys))
        .repartition(n_tasks, _HASH_COLUMN)
    )
    counts_df = _level_counts(partitioned_df, [*by, _HASH_COLUMN], score).drop(
        _HASH_COLUMN
    )
    hot_key_counts_df = _level_counts(ovr_df.filter(is_hot_key), by, score)
    return _ranked_levels(counts_df.unionByName(hot_key_counts_df), by, n_ovr_rows)


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> list[int]:
    indexed_df = df.withColumn("_number", monotonically_increasing_id())
    hash_counts = Counter(
        row[0]
        for row in collect_sample(indexed_df, [key_hash(keys)], ["_number"], n_rows)
    )
    return [key for key, count in hash_counts.items() if count >= HOT_KEY_MIN_SAMPLES]


def _ranked_levels(
    counts_df: DataFrame, by: Sequence[str], max_levels: int
) -> DataFrame:
    """Add ``tp`` and ``fp``: each class's positives and negatives at or above each score level."""
    counts_df = materialize(counts_df)
    level_desc = [-col("level")]
    return with_running_sums(
        counts_df, [*by, "class_name"], level_desc, _CUMULATIVE_COUNTS, max_levels
    )


def _to_one_vs_rest(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored_df.select(*by, explode_one_vs_rest())


def _level_counts(ovr_df: DataFrame, by: Sequence[str], level: Column) -> DataFrame:
    return ovr_df.groupBy(*by, "class_name", level.alias("level")).agg(
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
        F.min("proba").alias("lowest"),
        F.max("proba").alias("highest"),
    )


def _auc_aggregates() -> list[Column]:
    positives, negatives, tp, fp = map(col, ("positives", "negatives", "tp", "fp"))
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * (tp / (tp + fp)))
    return [
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
        zeroifnull(try_divide(precision_sum, n_positive)).alias("average_precision"),
    ]


def _include_all_classes(auc_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Ensure ungrouped results have a row for every class, even if the input is empty."""
    if by:
        return auc_df
    classes_df = create_small_dataframe(
        auc_df.sparkSession, zip(CLASSES), "class_name string"
    )
    defaults = {"n_positive": 0, "n_negative": 0, "average_precision": 0.0}
    return classes_df.join(auc_df, "class_name", "left").fillna(defaults)
