"""Column expressions over the ``pred_proba_*`` columns of scored matches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from touchline.functions.columns import ColumnOrName, as_column
from touchline.schema import PROBABILITY_COLUMNS, PROBABILITY_BY_CLASS


def pred_confidence() -> Column:
    """Return the highest class probability."""
    return greatest(*PROBABILITY_COLUMNS)


def pred_margin() -> Column:
    """Return the highest class probability minus the second highest (0 on a tie)."""
    away, draw, home = PROBABILITY_COLUMNS
    second_highest = greatest(least(away, draw), least(away, home), least(draw, home))
    return pred_confidence() - second_highest


def predict_label() -> Column:
    """Return the most probable class, breaking ties in the order A, D, H."""
    max_proba = pred_confidence()
    return coalesce(
        *(
            when(col(name) == max_proba, label)
            for label, name in PROBABILITY_BY_CLASS.items()
        )
    )


def probability_of(result: ColumnOrName) -> Column:
    """Return the predicted probability of ``result``, or null if it is not H, D or A."""
    result = as_column(result)
    return coalesce(
        *(
            when(result == label, col(name))
            for label, name in PROBABILITY_BY_CLASS.items()
        )
    )


def explode_one_vs_rest() -> Column:
    """Explode into one row per class, with ``class_name``, ``proba`` and ``is_positive``."""
    true_label = col("true_ftr")
    class_structs = (
        struct(
            lit(label).alias("class_name"),
            col(name).alias("proba"),
            (true_label == label).alias("is_positive"),
        )
        for label, name in PROBABILITY_BY_CLASS.items()
    )
    return inline(array(*class_structs))
