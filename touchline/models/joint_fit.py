"""Fit multiple outcome models using shared passes over one DataFrame.

In each pass, every task sums the derivatives of all unconverged models over its partition, Spark
aggregates the partial sums, and each model takes a Newton step. Convergence takes about six passes.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.functions.columns import ColumnOrName, as_column
from touchline.models.newton import NewtonSolver, compute_loss_sums
from touchline.models.outcome_model import OutcomeModel, Scaling, Term
from touchline.models.preprocessing import label_index
from touchline.schema import CLASSES


@dataclass(frozen=True)
class Candidate:
    """A model to fit on the rows in ``groups``, or on all rows if ``groups`` is None."""

    name: str
    class_sizes: Mapping[str, int]
    scalings: Sequence[Scaling]
    c: float = 1.0
    balanced: bool = False
    groups: Collection | None = None

    @property
    def classes(self) -> list[str]:
        """The class labels present in the training data, in model order."""
        return sorted(self.class_sizes)

    @property
    def sizes(self) -> np.ndarray:
        """The number of training rows in each class."""
        return np.array([self.class_sizes[code] for code in self.classes])

    @property
    def class_weights(self) -> np.ndarray:
        """The per-row loss weight for each class."""
        return (
            self.sizes.mean() / self.sizes
            if self.balanced
            else np.ones(len(self.classes))
        )

    def to_model(self, coefficients: np.ndarray) -> OutcomeModel:
        """Build a model from a coefficient matrix: an intercept row, then one row per feature."""
        intercepts, *weights = (
            coefficients - coefficients.mean(axis=1, keepdims=True)
        ).tolist()
        terms = [
            Term(**asdict(scaling), weights=row)
            for scaling, row in zip(self.scalings, weights, strict=True)
        ]
        return OutcomeModel(self.name, self.classes, intercepts, terms)


def fit_candidates(
    df: DataFrame, candidates: Sequence[Candidate], group: ColumnOrName | None = None
) -> list[OutcomeModel]:
    """Fit each candidate on its labelled rows, using the objective of ``logistic.fit_logreg``."""
    features = sorted(
        {s.feature for candidate in candidates for s in candidate.scalings}
    )
    train_df = df.select(
        as_column(lit(0) if group is None else group).alias("group"),
        label_index().alias("label"),
        *(col(name).cast("double") for name in features),
    )
    fits = [_FitState(candidate) for candidate in candidates]
    while active_fits := [fit for fit in fits if not fit.search.is_done]:
        for fit, sums in zip(
            active_fits, _aggregate_loss_sums(train_df, active_fits), strict=True
        ):
            fit.search.advance(sums)
    return [
        candidate.to_model(fit.search.coefficients)
        for candidate, fit in zip(candidates, fits, strict=True)
    ]


class _FitState:
    """A candidate's solver state and the parameters that tasks need to evaluate its loss."""

    def __init__(self, candidate: Candidate):
        self._class_weights = candidate.class_weights
        class_totals = candidate.sizes * self._class_weights
        self.search = NewtonSolver(len(candidate.scalings), class_totals, candidate.c)
        self._labels = np.array([CLASSES.index(code) for code in candidate.classes])
        self._groups = candidate.groups
        self._features = [scaling.feature for scaling in candidate.scalings]
        statistics = [(s.median, s.mean, s.deviation) for s in candidate.scalings]
        self._median, self._mean, self._deviation = np.reshape(statistics, (-1, 3)).T

    def sums(self, batch: pd.DataFrame, batch_groups: set) -> np.ndarray | None:
        """Return the loss sums for this candidate's rows in a batch, or None if no group matches."""
        if self._groups is not None:
            if batch_groups.isdisjoint(self._groups):
                return None
            batch = batch[batch["group"].isin(self._groups)]
        values = batch[self._features].to_numpy(float)
        imputed = np.where(np.isfinite(values), values, self._median)
        scaled = (imputed - self._mean) / self._deviation
        weighted_labels = (
            batch[["label"]].to_numpy() == self._labels
        ) * self._class_weights
        return compute_loss_sums(scaled, weighted_labels, self.search.coefficients)


def _aggregate_loss_sums(
    train_df: DataFrame, fits: Sequence[_FitState]
) -> list[np.ndarray]:
    def sum_over_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            batch_groups = set(batch["group"].tolist())
            for fit_index, fit in enumerate(fits):
                if (sums := fit.sums(batch, batch_groups)) is not None:
                    totals[fit_index] = totals.get(fit_index, 0) + sums
        for fit_index, sums in totals.items():
            yield pd.DataFrame(
                {"fit": fit_index, "cell": np.arange(len(sums)), "value": sums}
            )

    sums_pdf = (
        train_df.mapInPandas(sum_over_partition, "fit int, cell int, value double")
        .groupBy("fit", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    return [
        sums.to_numpy()
        for _, sums in sums_pdf.sort_values("cell").groupby("fit")["value"]
    ]
