"""In-memory outcome model fitting for training sets small enough for a single task."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from touchline.models.newton import NewtonSolver, compute_loss_sums


def fit_small_logreg(
    train_pdf: pd.DataFrame, features: Sequence[str], name: str, c: float
) -> dict:
    """Impute, scale and fit as in ``logistic.fit_logreg``; return a ``MODEL_SCHEMA`` record."""
    values = (
        train_pdf[list(features)].where(np.isfinite).dropna(axis="columns", how="all")
    )
    median = values.median()
    imputed = values.fillna(median)
    has_variance = imputed.min() < imputed.max()
    mean = imputed.mean().where(has_variance, median)
    std = imputed.std(ddof=0).where(has_variance, 1.0)
    scaled = ((imputed - mean) / std).to_numpy(float)
    one_hot_labels = pd.get_dummies(train_pdf["ftr"])

    solver = NewtonSolver(len(median), one_hot_labels.sum().tolist(), c)
    while not solver.is_done:
        solver.advance(
            compute_loss_sums(scaled, one_hot_labels.to_numpy(), solver.coefficients)
        )

    intercepts, *weights = solver.coefficients.tolist()
    terms = pd.DataFrame({"median": median, "mean": mean, "deviation": std})
    return {
        "model_name": name,
        "classes": list(one_hot_labels.columns),
        "intercepts": intercepts,
        "features": terms.assign(feature=terms.index, weights=weights).to_dict(
            "records"
        ),
    }
