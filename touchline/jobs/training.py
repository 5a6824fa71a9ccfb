"""Train outcome models on a stored match history."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.metrics import accuracy, log_loss
from touchline.jobs.history import read_labelled_history
from touchline.jobs.reports import classification_metrics
from touchline.models.logistic import TrainingSet, fit_logreg
from touchline.models.outcome_model import load_model, save_model
from touchline.models.per_league import fit_per_league, league_splits, predict_by_league
from touchline.operators.layout import get_existing_columns, require_columns
from touchline.operators.skew import salted_join
from touchline.operators.splits import split_chronological, split_last_season
from touchline.schema import (
    ALL_FEATURES,
    MATCH_KEY,
    ODDS_COLUMNS,
    POSITION_COLUMNS,
    ROW_ID,
)
from touchline.sources.scratch import materialize
from touchline.sources.tables import is_csv_table, write_json, write_parquet

log = logging.getLogger(__name__)

_MODEL_NAMES = {ODDS_COLUMNS: "odds_only_logreg", ALL_FEATURES: "form_odds_logreg"}


def train_model(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    metrics_path: str,
    features: Sequence[str] = ODDS_COLUMNS,
    c: float = 1.0,
    balanced: bool = False,
) -> dict[str, Any]:
    """Fit and save a model, evaluate the reloaded model on the test set, and write the metrics.

    The test set is the latest season. It falls back to the last 20% by date if there are no
    seasons, or the last 20% in stored order if there are no dates either. Returns the metrics.
    """
    history_df = read_labelled_history(spark, history_path, features, positioned=True)
    has_seasons = "season" in history_df.columns
    sort_columns = [
        *get_existing_columns(history_df, MATCH_KEY),
        *(get_existing_columns(history_df, ROW_ID) or POSITION_COLUMNS),
    ]
    history_df = history_df.select(
        *(["season"] if has_seasons else sort_columns), "ftr", *features
    )
    if is_csv_table(spark, history_path):
        # Fitting takes many passes, so materialize to parse the CSV only once.
        history_df = materialize(history_df)
    split = (
        split_last_season(history_df)
        if has_seasons
        else split_chronological(history_df)
    )
    training_set = TrainingSet.of(split.train, features)
    model_name = _MODEL_NAMES.get(tuple(features), "custom_logreg")
    save_model(spark, fit_logreg(training_set, model_name, c, balanced), model_path)

    model = load_model(spark, model_path)
    scored_df = model.predict(split.test.withColumnRenamed("ftr", "true_ftr"))
    metrics = {
        "model": model_name,
        "split": split.name,
        "features": model.feature_names,
        "n_train": training_set.size,
        **classification_metrics(scored_df, model.classes),
    }
    write_json(spark, metrics, metrics_path)
    log.info(
        "Saved %s to %s and its metrics to %s", model_name, model_path, metrics_path
    )
    log.info(
        "Accuracy %(accuracy).4f, macro F1 %(f1_macro).4f, log loss %(log_loss).4f",
        metrics,
    )
    return metrics


def train_per_league(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    output_path: str,
    features: Sequence[str] = ODDS_COLUMNS,
) -> DataFrame:
    """Fit and save one model per league, and write a table of their splits and test metrics.

    Reload a model with ``load_model(spark, models_path, league)``. A league whose training data
    lacks any of the three classes gets no model and null metrics, and does not fail the job.
    """
    history_df = read_labelled_history(spark, history_path, features)
    require_columns(history_df, [*ROW_ID, "league", "season"], "the history")
    leagues_df = materialize(league_splits(history_df))
    trainable_df = leagues_df.filter("is_fitted")
    matches_df = salted_join(history_df, trainable_df, ["league"], ROW_ID)
    is_test = col("season").eqNullSafe(col("test_season"))
    models_df = write_parquet(
        fit_per_league(matches_df.filter(~is_test), trainable_df, features), models_path
    )

    test_df = matches_df.filter(is_test).withColumnRenamed("ftr", "true_ftr")
    scored_df = predict_by_league(test_df, models_df, features)
    metrics_df = scored_df.groupBy("league").agg(log_loss(), accuracy())
    return write_parquet(leagues_df.join(metrics_df, "league", "left"), output_path)
