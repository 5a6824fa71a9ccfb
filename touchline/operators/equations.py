"""Sparse linear systems for team ratings, with one unknown per team, coupled by its matches.

For every ``season`` and ``unknown``, ``diagonal * x + sum(weight * x of other) = target``. The
off-diagonal entries (``season``, ``unknown``, ``other``, ``weight``) are symmetric and the system is
positive definite, so it is solved by preconditioned conjugate gradients until every residual is
within tolerance. All seasons are solved together, with one join and one aggregation per iteration.
"""

import math
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.operators.skew import Salt
from touchline.sources.scratch import ScratchTableManager, materialize

_MAX_STEPS = 5000
_UNKNOWN = ["season", "unknown"]
_OTHER = ["season", "other"]


class LinearSystem:
    """A distributed linear system for any number of seasons of any size. Call ``close`` when done.

    Iterations are stored in ``scratch``, so a solution is only valid until the next solve.
    """

    def __init__(self, off_diagonal: DataFrame, scratch: ScratchTableManager):
        self._bench = scratch
        self._salt = Salt(off_diagonal, _OTHER, [*_UNKNOWN, "other"])
        # Partition the matrix by the join key once, so each iteration shuffles only a vector.
        self._links = self._salt.partition(
            off_diagonal.select(*_UNKNOWN, "other", "weight")
        ).persist()

    def close(self) -> None:
        """Unpersist the cached off-diagonal entries."""
        self._links.unpersist()

    def _linked_sums(
        self, unknowns: DataFrame, value: Column, **metrics: Column
    ) -> tuple[DataFrame, dict[str, float]]:
        """Return the unknowns with ``linked``, the product of the off-diagonal matrix and ``value``,
        along with the aggregate ``metrics`` observed on the result."""
        vector = unknowns.select(
            "season", col("unknown").alias("other"), value.alias("value")
        )
        term = (col("weight") * col("value")).alias("linked")
        terms = self._salt.join(self._links, vector.hint("shuffle_hash")).select(
            *_UNKNOWN, term
        )
        summed = _sum_by_unknown(
            unknowns.withColumn("linked", lit(0.0)).unionByName(terms, True)
        )
        observation = Observation()
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        return (
            self._bench.replace("search", summed.observe(observation, *metric_exprs)),
            observation.get,
        )

    def solve(self, unknowns: DataFrame, tolerance: float) -> DataFrame:
        """Add the solution ``x`` to ``unknowns``, which must have ``diagonal`` and ``target`` columns.

        Uses the Chronopoulos and Gear (1989) variant, which needs one pass per iteration.
        """
        if self._links.isEmpty():
            solution = unknowns.withColumn("x", col("target") / col("diagonal"))
            return self._bench.replace("search", solution)
        residual = col("residual")
        preconditioned = residual / col("diagonal")
        preconditioned_matvec = residual + col("linked")
        metrics = {
            "size": F.sum(residual * preconditioned),
            "curvature": F.sum(preconditioned_matvec * preconditioned),
            "worst": F.max(F.abs(residual)),
        }
        initial_values = dict.fromkeys(("x", "direction", "image"), lit(0.0))
        state = unknowns.withColumns({**initial_values, "residual": col("target")})
        prev_norm_sq, alpha = math.inf, 1.0
        for _ in range(_MAX_STEPS):
            state, observed = self._linked_sums(state, preconditioned, **metrics)
            norm_sq, curvature, max_residual = itemgetter("size", "curvature", "worst")(
                observed
            )
            if max_residual <= tolerance:
                return state.select(*unknowns.columns, "x")
            beta = norm_sq / prev_norm_sq
            prev_norm_sq = norm_sq
            alpha = norm_sq / (curvature - beta * norm_sq / alpha)
            direction = preconditioned + beta * col("direction")
            direction_matvec = preconditioned_matvec + beta * col("image")
            updates = {
                "x": col("x") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
            state = state.withColumns(
                {**updates, "direction": direction, "image": direction_matvec}
            )
        raise ArithmeticError(f"the ratings did not settle in {_MAX_STEPS} steps")


def _sum_by_unknown(df: DataFrame) -> DataFrame:
    value_cols = [name for name in df.columns if name not in _UNKNOWN]
    return df.groupBy(*_UNKNOWN).sum(*value_cols).toDF(*_UNKNOWN, *value_cols)
