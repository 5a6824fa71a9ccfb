"""Temperature scaling: one calibration parameter per model to correct over- or underconfidence.

Dividing all class scores by the temperature never changes the predicted class.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, exp, explode, greatest, lit, when

from touchline.functions.metrics import match_log_loss
from touchline.functions.numbers import sum_columns
from touchline.models.model_per_row import score_with_all_models
from touchline.models.outcome_model import SCORES, with_predictions
from touchline.models.preprocessing import label_index
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_small_dataframe

COLDEST, HOTTEST = 0.05, 20.0

_RELATIVE_TOLERANCE = 1e-5

# Low enough to give zero probability at any allowed temperature, without overflowing when squared.
_SCORE_FLOOR = -1e150


def recalibrate(
    train_df: DataFrame,
    test_df: DataFrame,
    model_table: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Return each model's temperature, fitted on ``train_df``, and test log loss before and after."""
    temperatures = fit_temperatures(train_df, model_table, features)
    scored_df = score_with_all_models(
        test_df.withColumnRenamed("ftr", "true_ftr"), model_table, features
    )
    is_calibrated = col("is_after")
    applied_temperature = when(is_calibrated, col("temperature")).otherwise(1.0)
    comparison_df = (
        _with_model_value(scored_df, "temperature", temperatures)
        .withColumn("is_after", explode(lit([False, True])))
        .withColumns({score: col(score) / applied_temperature for score in SCORES})
    )
    return (
        with_predictions(comparison_df)
        .withColumn("loss", match_log_loss())
        .groupBy("model_name", "temperature")
        .agg(
            avg(when(~is_calibrated, col("loss"))).alias("log_loss_before"),
            avg(when(is_calibrated, col("loss"))).alias("log_loss_after"),
        )
    )


def fit_temperatures(
    train_df: DataFrame, model_table: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Find each model's temperature in [``COLDEST``, ``HOTTEST``] minimising unclipped log loss.

    The loss is convex in the inverse temperature. Each pass over the data computes its first and
    second derivatives for all models at once, giving one Newton step per model.
    """
    scores = array(*(greatest(score, lit(_SCORE_FLOOR)) for score in SCORES))
    label = col("label")
    other_classes = {
        f"lead_{offset}": (label + offset) % len(SCORES) for offset in (1, 2)
    }
    # The loss depends only on the score margin of each incorrect class over the true class.
    margins_df = materialize(
        score_with_all_models(
            train_df.withColumn("label", label_index()), model_table, features
        ).select(
            "model_name",
            *(
                (scores[index] - scores[label]).alias(name)
                for name, index in other_classes.items()
            ),
        )
    )
    margin_1, margin_2 = map(col, other_classes)
    max_margin = greatest(margin_1, margin_2, lit(0.0))
    softmax_terms = {
        f"mass_{index}": exp(col("sharpness") * (margin - max_margin))
        for index, margin in enumerate([lit(0.0), margin_1, margin_2])
    }
    total = sum_columns(map(col, softmax_terms))
    mean = (col("mass_1") * margin_1 + col("mass_2") * margin_2) / total
    mean_square = (
        col("mass_1") * margin_1 * margin_1 + col("mass_2") * margin_2 * margin_2
    ) / total

    searches = {
        name: _TemperatureSearch()
        for (name,) in model_table.select("model_name").collect()
    }
    while inverse_temperatures := {
        name: s.sharpness for name, s in searches.items() if not s.is_done
    }:
        derivatives = (
            _with_model_value(margins_df, "sharpness", inverse_temperatures)
            .withColumns(softmax_terms)
            .groupBy("model_name")
            .agg(
                avg(mean).alias("slope"),
                avg(mean_square - mean * mean).alias("curvature"),
            )
            .collect()
        )
        if not derivatives:
            raise ValueError("there are no training rows to fit temperatures on")
        for name, slope, curvature in derivatives:
            searches[name].advance(slope, curvature)
    return {name: 1 / search.sharpness for name, search in searches.items()}


def _with_model_value(
    df: DataFrame, col_name: str, values: Mapping[str, float]
) -> DataFrame:
    """Join each model's value as ``col_name``, dropping rows whose model is not in ``values``."""
    lookup_df = create_small_dataframe(
        df.sparkSession, values.items(), f"model_name string, {col_name} double"
    )
    return df.join(lookup_df, "model_name")


@dataclass
class _TemperatureSearch:
    """Newton's method on the inverse temperature (``sharpness``).

    Falls back to bisection when a step leaves the bracket.
    """

    sharpness: float = 1.0
    too_low: float = 0.0
    too_high: float = math.inf
    is_done: bool = False

    def advance(self, slope: float, curvature: float) -> None:
        """Update the bracket and inverse temperature from the derivatives at the current value."""
        if slope > 0:
            self.too_high = self.sharpness
        elif slope < 0:
            self.too_low = self.sharpness
        lower, upper = 1 / HOTTEST, 1 / COLDEST
        proposal = min(
            max(self.sharpness - slope / max(curvature, 1e-12), lower), upper
        )
        if proposal != self.sharpness and not self.too_low < proposal < self.too_high:
            proposal = math.sqrt(max(self.too_low, lower) * min(self.too_high, upper))
        self.is_done = math.isclose(
            proposal, self.sharpness, rel_tol=_RELATIVE_TOLERANCE
        )
        self.sharpness = proposal
