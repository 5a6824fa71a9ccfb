"""Outcome model persistence and scoring.

A model is stored as one Parquet row containing its classes, intercepts, and per-feature
preprocessing statistics and weights. Scoring converts that row into column expressions, so it
needs no shuffle and works on both batch and streaming DataFrames.
"""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    exp,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from touchline.functions.numbers import sum_columns, finite_or_null
from touchline.functions.probabilities import (
    pred_confidence,
    pred_margin,
    predict_label,
)
from touchline.operators.layout import require_columns
from touchline.schema import CLASSES, PROBABILITY_COLUMNS
from touchline.sources.files import Location
from touchline.sources.tables import create_small_dataframe, write_parquet

MODEL_SCHEMA = """
    model_name string,
    classes array<string>,
    intercepts array<double>,
    features array<struct<
        feature: string, median: double, mean: double, deviation: double, weights: array<double>
    >>
"""

# Temporary columns holding each class's score (logit) minus the row maximum, in CLASSES order.
SCORES = tuple(f"_score_{code.lower()}" for code in CLASSES)

# Scores are divided by this factor during summation so that finite features cannot cause overflow.
# It is a power of two, so the scaling does not affect rounding.
SCORE_UNIT = 2.0**256


@dataclass(frozen=True)
class Scaling:
    """Imputation and scaling statistics for one feature."""

    feature: str
    median: float
    mean: float
    deviation: float

    def standardized(self, unit: float = 1.0) -> Column:
        """Standardize the feature, imputing null, NaN and infinite values with the median."""
        value = coalesce(
            finite_or_null(col(self.feature).cast("double")), lit(self.median)
        )
        return (value - self.mean) / (self.deviation * unit)


@dataclass(frozen=True)
class Term(Scaling):
    """A scaled feature with its weight for each of the model's classes."""

    weights: list[float]


@dataclass(frozen=True)
class OutcomeModel:
    """A multinomial logistic regression together with its preprocessing."""

    model_name: str
    classes: list[str]
    intercepts: list[float]
    features: list[Term]

    @classmethod
    def from_row(cls, row: Row) -> "OutcomeModel":
        """Build a model from a ``MODEL_SCHEMA`` row."""
        terms = [Term(**term.asDict()) for term in row.features]
        return cls(row.model_name, row.classes, row.intercepts, terms)

    @property
    def feature_names(self) -> list[str]:
        """The input columns required for scoring."""
        return [term.feature for term in self.features]

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add the ``SCORES`` columns. Classes not seen in training score negative infinity."""
        require_columns(df, self.feature_names, f"the input of model {self.model_name}")
        scaled = {
            f"_z_{term.feature}": term.standardized(SCORE_UNIT)
            for term in self.features
        }
        terms = list(zip(self.features, map(col, scaled), strict=True))

        def build_score(code: str) -> Column:
            if code not in self.classes:
                return lit(-math.inf)
            index = self.classes.index(code)
            weighted_terms = (value * term.weights[index] for term, value in terms)
            return sum_columns(
                [lit(self.intercepts[index] / SCORE_UNIT), *weighted_terms]
            )

        return with_summed_scores(
            df.withColumns(scaled), map(build_score, CLASSES)
        ).drop(*scaled)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns to every row, including rows with missing feature values."""
        return with_predictions(self.with_scores(df))


def with_summed_scores(df: DataFrame, sums: Iterable[Column]) -> DataFrame:
    """Add ``SCORES`` from per-class sums expressed in ``SCORE_UNIT``, shifted to a maximum of 0."""
    shifted = {score: (col(score) - greatest(*SCORES)) * SCORE_UNIT for score in SCORES}
    return df.withColumns(dict(zip(SCORES, sums, strict=True))).withColumns(shifted)


def with_predictions(df: DataFrame) -> DataFrame:
    """Replace ``SCORES`` with softmax probabilities, predicted class, confidence and margin."""
    total = sum_columns(map(col, SCORES))
    column_pairs = zip(PROBABILITY_COLUMNS, SCORES, strict=True)
    prediction_cols = {
        "pred_ftr": predict_label(),
        "pred_confidence": pred_confidence(),
        "pred_margin": pred_margin(),
    }
    return (
        df.withColumns({score: exp(score) for score in SCORES})
        .withColumns({name: col(score) / total for name, score in column_pairs})
        .withColumns(prediction_cols)
        .drop(*SCORES)
    )


def to_model_table(spark: SparkSession, models: Iterable[OutcomeModel]) -> DataFrame:
    """Convert the models to a DataFrame with ``MODEL_SCHEMA``."""
    return create_small_dataframe(
        spark, [asdict(model).values() for model in models], MODEL_SCHEMA
    )


def save_model(spark: SparkSession, model: OutcomeModel, path: str) -> None:
    """Write a model to ``path``, overwriting any existing model."""
    write_parquet(to_model_table(spark, [model]), path)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the models at ``path``, one per row. Raise an error if the path does not exist."""
    Location(spark, path).require("model")
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> OutcomeModel:
    """Load the named model, or the only model at ``path`` if no name is given."""
    table = read_model_table(spark, path)
    rows = (table if name is None else table.filter(col("model_name") == name)).take(2)
    if not rows:
        raise FileNotFoundError(f"model not found: {name or 'none'} in {path}")
    if len(rows) > 1:
        raise ValueError(f"{path} holds several models; name the one to use")
    return OutcomeModel.from_row(rows[0])


def coefficients(model_table: DataFrame) -> DataFrame:
    """Return one coefficient row per model, class and ``term`` (a feature or ``intercept``)."""
    intercept = struct(
        lit("intercept").alias("term"), col("intercepts").alias("weights")
    )
    feature_terms = transform(
        "features",
        lambda f: struct(f["feature"].alias("term"), f["weights"].alias("weights")),
    )
    weight = get("weights", "class_index")
    return (
        model_table.select(
            "*", posexplode("classes").alias("class_index", "class_name")
        )
        .select("*", inline(array_append(feature_terms, intercept)))
        .withColumns({"weight": weight, "exp_weight": exp(weight)})
        .select(
            "model_name", "class_name", "term", "class_index", "weight", "exp_weight"
        )
    )
