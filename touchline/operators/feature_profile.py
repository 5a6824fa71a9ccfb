"""Feature profiling: distributions, drift and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from touchline.functions.columns import nested_literal
from touchline.functions.numbers import finite_or_null
from touchline.operators.ordered import with_running_sums
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_small_dataframe

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    repeats: str | None = None,
) -> DataFrame:
    """Count occurrences (``n``) of each ``value``, including null, per ``feature`` and group.

    Odds and form features have low cardinality, so this shrinks a table by orders of magnitude
    before the shuffle, and exact order statistics can be derived from the counts. ``repeats`` names
    a frequency weight column: the number of rows that each input row represents.
    """
    values = posexplode(array(*features).cast("array<double>")).alias("index", "value")
    return (
        df.select(*group_cols, expr(repeats or "1").alias("n"), values)
        .groupBy(*group_cols, "index", finite_or_null("value").alias("value"))
        .agg(F.sum("n").alias("n"))
        .select(
            *group_cols,
            get(lit(list(features)), "index").alias("feature"),
            "value",
            "n",
        )
    )


def include_all_features(report: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from a report keyed by ``feature``."""
    feature_names_df = create_small_dataframe(
        report.sparkSession, zip(features), "feature string"
    )
    return feature_names_df.join(report, "feature", "left")


def feature_drift(split_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure each feature's drift between the training rows and the rows marked ``is_test``.

    Returns the null rate and mean of each split, and the exact Kolmogorov-Smirnov distance.
    """
    splits = {"train": ~col("is_test"), "test": col("is_test")}
    counts = materialize(
        value_counts(split_df, features, ["is_test"])
        .groupBy("feature", "value")
        .agg(
            *(
                F.sum(col("n") * in_split.cast("int")).alias(split)
                for split, in_split in splits.items()
            )
        )
    )
    is_not_null = col("value").isNotNull()

    def summarize_split(split: str) -> list[Column]:
        non_null_count = F.sum(when(is_not_null, col(split)).otherwise(0))
        return [
            non_null_count.alias(f"{split}_known"),
            try_divide(F.sum(split) - non_null_count, F.sum(split)).alias(
                f"{split}_null_share"
            ),
            try_divide(F.sum(col(split) * col("value")), non_null_count).alias(
                f"{split}_mean"
            ),
        ]

    # One row per feature, so this is small enough to broadcast.
    totals = counts.groupBy("feature").agg(
        *summarize_split("train"), *summarize_split("test")
    )
    cumulative_counts = with_running_sums(
        counts.filter(is_not_null),
        ["feature"],
        ["value"],
        {f"{split}_up_to": split for split in splits},
    )
    train_cdf, test_cdf = (
        try_divide(f"{split}_up_to", f"{split}_known") for split in splits
    )
    distances = (
        cumulative_counts.join(broadcast(totals), "feature")
        .groupBy("feature")
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"))
    )
    return include_all_features(
        totals.join(distances, "feature", "left"), features
    ).select(
        "feature",
        "train_null_share",
        "test_null_share",
        "train_mean",
        "test_mean",
        "ks_distance",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The correlation is null if either column is constant over those rows.
    """
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))
    pairs_literal = nested_literal(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a: int, b: int>>"
    )
    pair_values = (
        df.select(array(*names).cast("array<double>").alias("values"))
        .select("values", inline(pairs_literal))
        .select("a", "b", get("values", "a").alias("x"), get("values", "b").alias("y"))
    )
    both_not_null = col("x").isNotNull() & col("y").isNotNull()
    x = when(both_not_null, col("x"))
    y = when(both_not_null, col("y"))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    pair_stats = pair_values.groupBy("a", "b").agg(
        count(x).alias("n_pairs"), when(has_variance, correlation).alias("correlation")
    )
    pair_names_df = create_small_dataframe(
        df.sparkSession,
        [(a, b, names[a], names[b]) for a, b in pairs],
        "a int, b int, variable_a string, variable_b string",
    )
    return (
        pair_names_df.join(pair_stats, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n_pairs": 0})
    )


def approx_quantiles(
    history: DataFrame, features: Sequence[str], relative_error: float = 0.0005
) -> DataFrame:
    """Estimate each feature's ``QUANTILES`` per season and overall (``all``) in a single pass."""
    quantile_levels = lit(list(QUANTILES.values()))
    summaries = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            percentile_approx(name, quantile_levels, round(1 / relative_error)).alias(
                "estimates"
            ),
        )
        for name in features
    )
    estimates = (
        get("estimates", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        history.withColumn("season", explode(array("season", lit("all"))))
        .groupBy("season")
        .agg(array(*summaries).alias("summaries"))
        .select("season", inline("summaries"))
        .select("season", "feature", "n_values", *estimates)
    )
