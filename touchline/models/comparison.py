"""Compare fitted models, and the features of one model, on the same held-out matches.

The actual result of each match must be in ``true_ftr``. No model is refitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, struct, when

from touchline.functions.metrics import (
    accuracy,
    headline_metrics,
    log_loss,
    match_log_loss,
)
from touchline.models.model_per_row import score_with_all_models
from touchline.models.outcome_model import OutcomeModel, with_predictions
from touchline.operators.bootstrap import metric_intervals
from touchline.operators.ordered import with_rank
from touchline.schema import ROW_ID
from touchline.sources.scratch import materialize


def rank_models(
    test_df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each model's headline metrics and its rank (``place``) by log loss, then name."""
    metrics_df = materialize(
        with_predictions(score_with_all_models(test_df, models_df, features))
        .groupBy("model_name")
        .agg(count("*").alias("n_test"), *headline_metrics())
    )
    ranked_df = with_rank(
        metrics_df, [], ["log_loss", "model_name"], ["model_name"], "place"
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def feature_importance(test_df: DataFrame, model: OutcomeModel) -> DataFrame:
    """Evaluate the model with each feature in turn set to null, and so imputed with its median.

    A ``loss_ratio`` above 1 means that the feature helps; ``n_changed`` counts flipped predictions.
    """
    features = model.feature_names
    baseline_df = model.predict(test_df).select(
        "true_ftr",
        *features,
        col("pred_ftr").alias("usual_ftr"),
        match_log_loss().alias("usual_loss")
    )
    ablated_df = baseline_df.withColumn("feature", explode(lit(features))).withColumns(
        {name: when(col("feature") != name, col(name)) for name in features}
    )
    return (
        model.predict(ablated_df)
        .groupBy("feature")
        .agg(
            accuracy(),
            log_loss(),
            (log_loss() / avg("usual_loss")).alias("loss_ratio"),
            count_if(col("pred_ftr") != col("usual_ftr")).alias("n_changed"),
        )
    )


def bootstrap_against_baseline(
    test_df: DataFrame, model: OutcomeModel, baseline: OutcomeModel
) -> DataFrame:
    """Compute bootstrap intervals for a model's metrics and its loss relative to a baseline."""
    prediction = struct(
        *ROW_ID, "true_ftr", "pred_ftr", match_log_loss().alias("loss")
    ).alias("verdict")
    scored_df = materialize(
        model.predict(test_df).select(prediction, "true_ftr", *baseline.feature_names)
    )
    paired_df = baseline.predict(scored_df).select(
        "verdict.*", match_log_loss().alias("baseline_loss")
    )
    return metric_intervals(paired_df)
