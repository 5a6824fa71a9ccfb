"""What jobs tell about their results: metrics documents and previews."""

import logging
from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from touchline.functions.metrics import confusion_counts, headline_metrics
from touchline.operators.evaluation import MACRO_AVERAGE, WEIGHTED_AVERAGE
from touchline.schema import CLASSES

PREVIEW_ROWS = 10

# The field names of a class in a metrics document.
_REPORT_FIELDS = ("precision", "recall", "f1-score", "support")


def classification_metrics(scored: DataFrame, classes: Sequence[str]) -> dict[str, Any]:
    """The part that training and evaluation documents share. Having no rows is an error.

    The confusion matrix has a row per true and a column per predicted class, in ``classes`` order.
    """
    totals = scored.agg(
        count("*").alias("n_test"), *headline_metrics(), confusion_counts()
    )
    metrics = totals.first().asDict()
    if not metrics["n_test"]:
        raise ValueError(
            "there are no test rows: the history holds no match with a result"
        )
    matrix = metrics.pop("confusion_matrix")
    positions = [CLASSES.index(code) for code in classes]
    return {
        "classes": list(classes),
        **metrics,
        "classification_report": _class_report(np.array(matrix), metrics["accuracy"]),
        "confusion_matrix": [
            [matrix[row][column] for column in positions] for row in positions
        ],
    }


def log_preview(log: logging.Logger, title: str, rows: DataFrame) -> None:
    """Log the first rows of a table. Nothing is computed if nobody would see them."""
    if log.isEnabledFor(logging.INFO):
        table = pd.DataFrame(rows.take(PREVIEW_ROWS), columns=rows.columns)
        log.info("%s:\n%s", title, table.to_string(index=False, max_colwidth=40))


def _class_report(matrix: np.ndarray, accuracy: float) -> dict[str, Any]:
    """What ``evaluation.class_report`` gives, from confusion counts that are already at hand."""
    hits = matrix.diagonal()
    support = matrix.sum(axis=1)
    predicted = matrix.sum(axis=0)
    bases = np.column_stack([predicted, support, (support + predicted) / 2])
    scores = hits[:, None] / np.where(bases > 0, bases, 1)
    occurs = support + predicted > 0

    def entry(figures: np.ndarray, n_matches: int) -> dict[str, float]:
        return dict(
            zip(_REPORT_FIELDS, [*figures.tolist(), int(n_matches)], strict=True)
        )

    return {
        **{
            CLASSES[code]: entry(scores[code], support[code])
            for code in np.flatnonzero(occurs)
        },
        "accuracy": accuracy,
        MACRO_AVERAGE: entry(scores[occurs].mean(axis=0), support.sum()),
        WEIGHTED_AVERAGE: entry(
            np.average(scores, axis=0, weights=support), support.sum()
        ),
    }
