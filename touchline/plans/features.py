"""Queries for train/test splits, feature preprocessing and feature profiling."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import home_result
from touchline.models.preprocessing import (
    feature_statistics,
    fit_scalings,
    model_ready_columns,
)
from touchline.operators import feature_profile, splits, summaries
from touchline.operators.history import build_history
from touchline.plans import inputs
from touchline.schema import ALL_FEATURES


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled matches with the latest 20% flagged as the test set."""
    split = splits.split_chronological(inputs.load_labelled_matches(spark, data_dir))
    return split.rows.select("row_id", "match_date", "ftr", "is_test")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled matches with a reproducible 20% sample of each class flagged as the test set."""
    split = splits.split_stratified(inputs.load_labelled_matches(spark, data_dir))
    return split.rows.select("row_id", "ftr", "is_test")


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median, mean and standard deviation on the training seasons."""
    split = splits.split_last_season(inputs.build_feature_table(spark, data_dir))
    return feature_statistics(split.train, ALL_FEATURES)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed and scaled features with encoded labels and the train/test flag."""
    split = splits.split_last_season(inputs.build_feature_table(spark, data_dir))
    columns = model_ready_columns(fit_scalings(split.train, ALL_FEATURES), ALL_FEATURES)
    return split.rows.select("row_id", "is_test", *columns)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training seasons and the holdout season."""
    split = splits.split_last_season(inputs.build_feature_table(spark, data_dir))
    return feature_profile.feature_drift(split.rows, ALL_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the match result."""
    history = inputs.load_labelled_history(spark, data_dir).withColumn(
        "home_result", home_result()
    )
    return feature_profile.correlations(history, [*ALL_FEATURES, "home_result"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each feature, per season and over the full history."""
    history = build_history(inputs.load_matches(spark, data_dir))
    return feature_profile.approx_quantiles(history, ALL_FEATURES)


def rest_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution by home and away rest days before the match."""
    return summaries.rest_effect(inputs.load_labelled_history(spark, data_dir))
