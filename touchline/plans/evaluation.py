"""Model evaluation queries. Unless noted, these evaluate the full model on the latest season."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import evaluation as job
from touchline.models import comparison
from touchline.operators import auc, diagnostics, evaluation
from touchline.plans import inputs
from touchline.plans.inputs import FULL_MODEL, ODDS_MODEL
from touchline.schema import ALL_FEATURES, CLASSES, HISTORY_COLUMNS, PROBABILITY_COLUMNS
from touchline.sources.scratch import (
    materialize,
    create_scratch_dir,
    write_scratch_table,
)
from touchline.sources.tables import create_small_dataframe


def evaluate_on(history: DataFrame, data_dir: str) -> DataFrame:
    """Stage the match history, run the evaluation job and return one row of summary metrics."""
    spark = history.sparkSession
    output_dir = create_scratch_dir(spark)
    metrics = job.evaluate_model(
        spark,
        write_scratch_table(history),
        inputs.get_table_path(data_dir, "saved_models"),
        f"{output_dir}/metrics.json",
        f"{output_dir}/test_predictions.csv",
        FULL_MODEL,
    )
    metric_names = (
        "accuracy",
        "f1_macro",
        "log_loss",
        "roc_auc_ovr_macro",
        "pr_auc_ovr_macro",
    )
    class_shares = [
        metrics["class_distribution_test"].get(label, 0.0) for label in CLASSES
    ]
    return create_small_dataframe(
        spark,
        [
            [
                metrics["split"],
                metrics["n_test"],
                *(metrics[name] for name in metric_names),
                *class_shares,
            ]
        ],
        """split_name string, n_test bigint, accuracy double, f1_macro double, log_loss double,
           roc_auc_ovr_macro double, pr_auc_ovr_macro double,
           share_a double, share_d double, share_h double""",
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics, AUC scores and the class distribution."""
    return evaluate_on(_held_out_history(spark, data_dir), data_dir)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout match with its features, label and prediction."""
    return job.export_test_predictions(
        spark,
        write_scratch_table(_held_out_history(spark, data_dir)),
        inputs.get_table_path(data_dir, "saved_models"),
        f"{create_scratch_dir(spark)}/test_predictions.csv",
        FULL_MODEL,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout matches by true and predicted class."""
    return evaluation.confusion_matrix(_scored_holdout(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with their averages."""
    return evaluation.class_report(_scored_holdout(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each class."""
    return auc.class_auc(_scored_holdout(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed frequencies in ten bins per class."""
    return diagnostics.calibration_table(_scored_holdout(spark, data_dir))


def accuracy_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and coverage at each prediction margin threshold."""
    return diagnostics.accuracy_by_margin(_scored_holdout(spark, data_dir))


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves for each class."""
    return diagnostics.threshold_curves(_scored_holdout(spark, data_dir))


def value_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns on bets whose predicted probability exceeds the odds-implied probability."""
    return diagnostics.value_bet_returns(_scored_holdout(spark, data_dir))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by log loss on the latest season."""
    test_df = _holdout(spark, data_dir).select("row_id", "true_ftr", *ALL_FEATURES)
    return comparison.rank_models(
        test_df, inputs.saved_models(spark, data_dir), ALL_FEATURES
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in model performance when each feature in turn is treated as missing."""
    model = inputs.load_saved_model(spark, data_dir, FULL_MODEL)
    return comparison.feature_importance(_holdout(spark, data_dir), model)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the metrics and the loss relative to the odds model."""
    full_model, odds_model = (
        inputs.load_saved_model(spark, data_dir, name)
        for name in (FULL_MODEL, ODDS_MODEL)
    )
    return comparison.bootstrap_against_baseline(
        _holdout(spark, data_dir), full_model, odds_model
    )


def metrics_by_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's metrics for every league and season."""
    group_cols = ["league", "season"]
    predictions = _scored_history(spark, data_dir)
    metric_inputs = predictions.select(
        *group_cols, "true_ftr", "pred_ftr", *PROBABILITY_COLUMNS
    )
    return evaluation.metrics_by(materialize(metric_inputs), group_cols)


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class ROC AUC and average precision over the full history."""
    return auc.approx_class_auc(_scored_history(spark, data_dir))


def market_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the odds model with the odds-implied probabilities for each season."""
    matches = inputs.load_labelled_matches(spark, data_dir).withColumnRenamed(
        "ftr", "true_ftr"
    )
    model = inputs.load_saved_model(spark, data_dir, ODDS_MODEL)
    return diagnostics.market_baseline(model.predict(matches))


def _held_out_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_holdout_history(spark, data_dir).select(
        "row_id", *HISTORY_COLUMNS
    )


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _held_out_history(spark, data_dir).withColumnRenamed("ftr", "true_ftr")


def _scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_saved_model(spark, data_dir, FULL_MODEL).predict(
        _holdout(spark, data_dir)
    )


def _scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = inputs.load_labelled_history(spark, data_dir).withColumnRenamed(
        "ftr", "true_ftr"
    )
    return inputs.load_saved_model(spark, data_dir, FULL_MODEL).predict(history)
