"""Model training queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import training
from touchline.models import experiments
from touchline.models.forest import fit_forest, predict_with_forest
from touchline.models.logistic import TrainingSet, fit_logreg
from touchline.models.outcome_model import coefficients, read_model_table, save_model
from touchline.models.temperature import recalibrate
from touchline.operators.splits import split_last_season
from touchline.plans import inputs
from touchline.schema import ALL_FEATURES, ODDS_COLUMNS, PROBABILITY_COLUMNS
from touchline.sources.scratch import create_scratch_dir, write_scratch_table
from touchline.sources.tables import create_small_dataframe


def run_training_job(history: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Stage the match history, run the training job and return one row of summary metrics."""
    spark = history.sparkSession
    output_dir = create_scratch_dir(spark)
    metrics = training.train_model(
        spark,
        write_scratch_table(history),
        f"{output_dir}/model",
        f"{output_dir}/metrics.json",
        feature_cols,
    )
    summary_keys = (
        "model",
        "split",
        "n_train",
        "n_test",
        "accuracy",
        "f1_macro",
        "log_loss",
    )
    return create_small_dataframe(
        spark,
        [[metrics[key] for key in summary_keys]],
        """model_name string, split_name string, n_train bigint, n_test bigint,
           accuracy double, f1_macro double, log_loss double""",
    )


def train_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the odds-only model and evaluate it on the latest season."""
    matches = inputs.load_labelled_matches(spark, data_dir)
    return run_training_job(
        matches.select("season", "ftr", *ODDS_COLUMNS), ODDS_COLUMNS
    )


def train_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on form, rest and odds features and evaluate it on the latest season."""
    history = inputs.load_labelled_history(spark, data_dir)
    return run_training_job(
        history.select("season", "ftr", *ALL_FEATURES), ALL_FEATURES
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the full model, then return its coefficients by class and feature."""
    split = split_last_season(inputs.build_feature_table(spark, data_dir))
    model = fit_logreg(TrainingSet.of(split.train, ALL_FEATURES), "form_odds_logreg")
    model_path = f"{create_scratch_dir(spark)}/model"
    save_model(spark, model, model_path)
    return coefficients(read_model_table(spark, model_path)).drop("model_name")


def train_balanced_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full model with balanced class weights and score the latest season."""
    split = split_last_season(inputs.build_feature_table(spark, data_dir))
    model = fit_logreg(
        TrainingSet.of(split.train, ALL_FEATURES), "balanced", balanced=True
    )
    return _select_labelled_predictions(model.predict(split.test))


def train_tree_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on form, rest and odds features and score the latest season."""
    split = split_last_season(inputs.build_feature_table(spark, data_dir))
    return _select_labelled_predictions(
        predict_with_forest(fit_forest(split.train, ALL_FEATURES), split.test)
    )


def train_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a separate odds model for each league."""
    matches = inputs.load_labelled_matches(spark, data_dir)
    history_path = write_scratch_table(
        matches.select("row_id", "league", "season", "ftr", *ODDS_COLUMNS)
    )
    output_dir = create_scratch_dir(spark)
    return training.train_per_league(
        spark, history_path, f"{output_dir}/models", f"{output_dir}/metrics"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full model on each season, training only on earlier seasons."""
    return experiments.walk_forward_backtest(
        inputs.build_feature_table(spark, data_dir)
    )


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's validation loss at five regularization strengths, flagging the best."""
    return experiments.tune_regularization(inputs.build_feature_table(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loss across feature sets: none, rest only, form only, odds only and all features."""
    return experiments.compare_feature_sets(inputs.build_feature_table(spark, data_dir))


def recalibrate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling for each saved model and report its effect on holdout log loss."""
    split = split_last_season(inputs.build_feature_table(spark, data_dir))
    return recalibrate(
        split.train, split.test, inputs.saved_models(spark, data_dir), ALL_FEATURES
    )


def _select_labelled_predictions(predictions: DataFrame) -> DataFrame:
    labelled_predictions = predictions.withColumnRenamed("ftr", "true_ftr")
    return labelled_predictions.select(
        "row_id", "true_ftr", "pred_ftr", *PROBABILITY_COLUMNS
    )
