"""Evaluate a saved model on a stored match history without refitting it."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.history import read_labelled_history
from touchline.jobs.reports import classification_metrics
from touchline.models.outcome_model import OutcomeModel, load_model
from touchline.operators.auc import class_auc, macro_auc
from touchline.operators.layout import get_existing_columns
from touchline.operators.splits import split_last_season, split_stratified
from touchline.schema import (
    ALL_FEATURES,
    CLASSES,
    MATCH_KEY,
    PROBABILITY_COLUMNS,
    ROW_ID,
)
from touchline.sources.scratch import materialize
from touchline.sources.tables import write_csv, write_json

log = logging.getLogger(__name__)


def evaluate_model(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    metrics_path: str,
    predictions_path: str,
    model_name: str | None = None,
) -> dict[str, Any]:
    """Score the test set, write the predictions and metrics, and return the metrics.

    The test set is the latest season, or a stratified random 20% if the history has no seasons.
    """
    model = load_model(spark, model_path, model_name)
    scored_df, split_name = _write_test_predictions(
        spark, history_path, model, predictions_path
    )
    metrics = classification_metrics(scored_df, model.classes)
    report = metrics["classification_report"]
    supports = {label: report[label]["support"] for label in CLASSES if label in report}
    class_distribution = {
        label: support / metrics["n_test"]
        for label, support in supports.items()
        if support
    }
    metrics = {
        "split": split_name,
        **macro_auc(class_auc(scored_df, n_stored=metrics["n_test"])).first().asDict(),
        "class_distribution_test": class_distribution,
        **metrics,
    }
    write_json(spark, metrics, metrics_path)
    log.info(
        "Wrote metrics to %s and test predictions to %s", metrics_path, predictions_path
    )
    log.info(
        "Accuracy %(accuracy).4f, macro F1 %(f1_macro).4f, log loss %(log_loss).4f",
        metrics,
    )
    return metrics


def export_test_predictions(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> DataFrame:
    """Write and return the test matches with their raw features, results and predictions."""
    model = load_model(spark, model_path, model_name)
    return _write_test_predictions(spark, history_path, model, output_path)[0]


def _write_test_predictions(
    spark: SparkSession, history_path: str, model: OutcomeModel, output_path: str
) -> tuple[DataFrame, str]:
    history_df = read_labelled_history(spark, history_path, model.feature_names)
    if "season" in history_df.columns:
        test_df = split_last_season(history_df).test
        split_name = "season_last_as_test"
    else:
        log.warning(
            "No seasons in the history: a random test set may include training matches"
        )
        split = split_stratified(history_df)
        test_df, split_name = split.test, split.name
    passthrough_columns = get_existing_columns(
        history_df, [*ROW_ID, *MATCH_KEY, "season", *ALL_FEATURES]
    )
    scored_df = model.predict(test_df.withColumnRenamed("ftr", "true_ftr"))
    scored_df = materialize(
        scored_df.select(
            *passthrough_columns, "true_ftr", "pred_ftr", *PROBABILITY_COLUMNS
        )
    )
    write_csv(scored_df, output_path)
    return scored_df, split_name
