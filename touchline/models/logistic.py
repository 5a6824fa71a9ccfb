"""Fit the multinomial logistic regression model for match outcomes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get, lit

from touchline.models.joint_fit import Candidate, fit_candidates
from touchline.models.outcome_model import OutcomeModel, Scaling
from touchline.models.preprocessing import fit_scalings, label_index
from touchline.operators.layout import require_columns
from touchline.sources.scratch import materialize

MAX_ITERATIONS = 2000

_TOLERANCE = 1e-10

# A small feature set, such as the three odds, has far fewer distinct combinations than matches.
_MAX_FEATURES_FOR_DEDUP = 3


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with their class counts and preprocessing statistics.

    For small feature sets, ``merged`` holds the deduplicated rows, with counts in ``repeats``.
    """

    rows: DataFrame
    class_sizes: Mapping[str, int]
    scalings: Sequence[Scaling]
    merged: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Count rows per class and fit the preprocessing. Raise ``ValueError`` on empty input."""
        require_columns(df, [*features, "ftr"], "the training rows")
        deduped_df = None
        if len(features) <= _MAX_FEATURES_FOR_DEDUP:
            deduped_df = materialize(
                df.groupBy("ftr", *features).agg(count("*").alias("repeats"))
            )
        weighted_df = (
            df.withColumn("repeats", lit(1)) if deduped_df is None else deduped_df
        )
        class_sizes = dict(weighted_df.groupBy("ftr").sum("repeats").collect())
        if not class_sizes:
            raise ValueError(
                "there are no training rows: no labelled match precedes the test set"
            )
        return cls(
            df, class_sizes, fit_scalings(weighted_df, features, "repeats"), deduped_df
        )

    @property
    def size(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes.values())


def fit_logreg(
    training: TrainingSet, name: str, c: float = 1.0, balanced: bool = False
) -> OutcomeModel:
    """Fit a multinomial logistic regression with L2 regularisation.

    The objective is ``c`` times the summed log loss plus half the sum of the squared weights.
    Intercepts are not penalised and sum to 0. Classes are in alphabetical order. With ``balanced``,
    every class has the same total weight in the loss, so that draws are also predicted.

    For small feature sets, MLlib fits the deduplicated, weighted rows. Otherwise each pass scans
    the full history, so Newton's method is used: it needs about six passes, versus sixty for L-BFGS.
    """
    candidate = Candidate(name, training.class_sizes, training.scalings, c, balanced)
    if (
        training.merged is not None
        and training.scalings
        and len(training.class_sizes) > 1
    ):
        return _fit_deduplicated(training, candidate)
    return fit_candidates(training.rows, [candidate])[0]


def _fit_deduplicated(training: TrainingSet, candidate: Candidate) -> OutcomeModel:
    label = label_index(candidate.classes).alias("label")
    weight = col("repeats") * get(lit(candidate.class_weights.tolist()), label)
    vector = array_to_vector(
        array(*(scaling.standardized() for scaling in training.scalings))
    )
    lr_model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        # MLlib's penalty is relative to the mean loss, whereas c scales the summed loss.
        regParam=1 / (candidate.c * training.size),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(
        training.merged.select(label, vector.alias("features"), weight.alias("weight"))
    )
    intercepts = lr_model.interceptVector.toArray()
    weights = lr_model.coefficientMatrix.toArray()
    return candidate.to_model(np.vstack([intercepts, weights.T]))
