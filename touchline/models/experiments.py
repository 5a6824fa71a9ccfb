"""Experiments that fit the outcome model several times on a labelled match history.

All fits in an experiment share their scans of the history, which should be a stored or
materialized table.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from touchline.functions.dates import season_start_year
from touchline.functions.metrics import headline_metrics, log_loss
from touchline.models.joint_fit import Candidate, fit_candidates
from touchline.models.logistic import TrainingSet
from touchline.models.model_per_row import flatten_models, predict_with_row_model
from touchline.models.outcome_model import OutcomeModel, Scaling, to_model_table
from touchline.models.preprocessing import fit_scalings_by_key
from touchline.operators.feature_profile import value_counts
from touchline.operators.splits import split_last_season
from touchline.schema import ALL_FEATURES, CLASSES, FEATURE_SETS
from touchline.sources.tables import create_small_dataframe


def walk_forward_backtest(
    history_df: DataFrame, features: Sequence[str] = ALL_FEATURES, min_seasons: int = 3
) -> DataFrame:
    """Evaluate each season with a model trained only on earlier seasons.

    Seasons are derived from dates alone, so a misnamed file cannot leak later matches. A season is
    tested once at least ``min_seasons`` others precede it and together contain all three classes.
    """
    spark = history_df.sparkSession
    matches_df = history_df.select(
        season_start_year("match_date").alias("year"), "ftr", *features
    )
    folds = _count_classes_before_years(matches_df, min_seasons)
    scalings = _fit_scalings_before_years(matches_df, features, list(folds))
    candidates = [
        Candidate(str(year), class_counts, scalings.get(year, []), groups=range(year))
        for year, class_counts in folds.items()
    ]
    models_df = to_model_table(
        spark, fit_candidates(matches_df, candidates, group="year")
    )
    flat_models_df = flatten_models(models_df, features).withColumn(
        "year", col("model_name").cast("int")
    )
    # There is only one model per season, so the table is small enough to broadcast.
    test_df = matches_df.withColumnRenamed("ftr", "true_ftr").join(
        broadcast(flat_models_df), "year"
    )
    metrics_df = (
        predict_with_row_model(test_df, features)
        .groupBy("year")
        .agg(F.count("*").alias("n_test"), *headline_metrics())
    )
    fold_rows = [
        (year, f"{year}/{year + 1}", counts.total()) for year, counts in folds.items()
    ]
    folds_df = create_small_dataframe(
        spark, fold_rows, "year int, test_season string, n_train bigint"
    )
    return folds_df.join(metrics_df, "year").drop("year")


def tune_regularization(
    history_df: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    c_exponents: Sequence[int] = (-6, -4, -2, 0, 2),
) -> DataFrame:
    """Validate each power of ten for ``c`` on the second-to-last season, holding out the last.

    ``is_best`` marks the lowest validation loss. Ties go to the stronger regularization.
    """
    spark = history_df.sparkSession
    split = split_last_season(split_last_season(history_df).train)
    training_set = TrainingSet.of(split.train, features)
    candidates = [
        Candidate(
            str(exponent),
            training_set.class_sizes,
            training_set.scalings,
            c=10.0**exponent,
        )
        for exponent in c_exponents
    ]
    models = fit_candidates(training_set.rows, candidates)
    metrics_df = (
        _score_all(split.test, models)
        .groupBy("model_name")
        .agg(log_loss(), F.count("*"))
    )
    results = sorted(
        (loss, int(name), size) for name, loss, size in metrics_df.collect()
    )
    return create_small_dataframe(
        spark,
        [
            (exponent, training_set.size, n, loss, exponent == results[0][1])
            for loss, exponent, n in results
        ],
        "c_exponent int, n_fit bigint, n_validation bigint, log_loss double, is_best boolean",
    )


def compare_feature_sets(
    history_df: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Fit one model per feature set on the same rows and return its training and test log loss."""
    spark = history_df.sparkSession
    split = split_last_season(history_df)
    all_features = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    training_set = TrainingSet.of(split.train, all_features)
    candidates = [
        Candidate(
            name,
            training_set.class_sizes,
            [s for s in training_set.scalings if s.feature in features],
        )
        for name, features in feature_sets.items()
    ]
    models = fit_candidates(training_set.rows, candidates)
    grouped_scores = _score_all(split.rows, models).groupBy("model_name", "is_test")
    losses = {
        (name, is_test): loss
        for name, is_test, loss in grouped_scores.agg(log_loss()).collect()
    }
    return create_small_dataframe(
        spark,
        [
            (c.name, len(c.scalings), losses[c.name, False], losses[c.name, True])
            for c in candidates
        ],
        "feature_set string, n_features int, train_log_loss double, test_log_loss double",
    )


def _score_all(df: DataFrame, models: Sequence[OutcomeModel]) -> DataFrame:
    """Union the predictions of all models. Each reads its own columns and needs no shuffle."""
    df = df.withColumnRenamed("ftr", "true_ftr")
    scored_dfs = (
        m.predict(df).withColumn("model_name", lit(m.model_name)) for m in models
    )
    return reduce(lambda left, right: left.union(right), scored_dfs)


def _fit_scalings_before_years(
    df: DataFrame, features: Sequence[str], years: list[int]
) -> dict[int, list[Scaling]]:
    """Fit each year's preprocessing on the rows from earlier years, in a single pass."""
    counts_df = (
        value_counts(df, features, ["year"])
        .withColumn("tested", explode(lit(years).cast("array<int>")))
        .filter(col("year") < col("tested"))
        .groupBy("tested", "feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    return fit_scalings_by_key(counts_df, "tested", features)


def _count_classes_before_years(df: DataFrame, min_seasons: int) -> dict[int, Counter]:
    """Return the class counts over all earlier years for each eligible test year."""
    counts_by_year: dict[int, Counter] = {}
    for year, label, count in df.groupBy("year", "ftr").count().collect():
        counts_by_year.setdefault(year, Counter())[label] = count
    folds, cumulative_counts = {}, Counter()
    for n_prior_seasons, year in enumerate(sorted(counts_by_year)):
        if n_prior_seasons >= min_seasons and len(cumulative_counts) == len(CLASSES):
            folds[year] = cumulative_counts
        cumulative_counts = cumulative_counts + counts_by_year[year]
    return folds
