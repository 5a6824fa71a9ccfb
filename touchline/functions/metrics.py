"""Classification metrics over scored matches with ``true_ftr``, ``pred_ftr`` and ``pred_proba_*``.

All aggregates are built from counts and sums, so they support map-side partial aggregation and
can be computed together in a single pass, globally or per group.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    raise_error,
    try_divide,
    zeroifnull,
)

from touchline.functions.numbers import sum_columns
from touchline.functions.probabilities import probability_of
from touchline.schema import CLASSES

# Clip probabilities this far from 0 and 1, so a confident wrong prediction has a finite log loss.
PROBABILITY_CLIP = 2.0**-52


def is_correct() -> Column:
    """Check whether the predicted result equals the true result."""
    return col("pred_ftr") == col("true_ftr")


def match_log_loss() -> Column:
    """Compute the per-match log loss, raising an error if the true result is not H, D or A."""
    true_proba = coalesce(
        probability_of("true_ftr"), raise_error("true_ftr must be H, D or A")
    )
    return -log(
        least(greatest(true_proba, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP))
    )


def fraction_where(condition: Column) -> Column:
    """Compute the fraction of rows that satisfy a condition."""
    return avg(condition.cast("double"))


def accuracy() -> Column:
    """Compute the fraction of matches predicted correctly."""
    return fraction_where(is_correct()).alias("accuracy")


def log_loss() -> Column:
    """Compute the mean negative natural log of the probability assigned to the true result."""
    return avg(match_log_loss()).alias("log_loss")


def class_counts(code: str) -> tuple[Column, Column, Column]:
    """Return the support, predicted count and true positive count for a class."""
    is_true = col("true_ftr") == code
    is_predicted = col("pred_ftr") == code
    return count_if(is_true), count_if(is_predicted), count_if(is_true & is_predicted)


def f1_macro() -> Column:
    """Compute the unweighted mean F1 over the classes present in the true or predicted labels."""
    f1_scores = [
        try_divide(2 * true_positives, support + n_predicted)
        for support, n_predicted, true_positives in map(class_counts, CLASSES)
    ]
    n_classes = sum_columns(score.isNotNull().cast("int") for score in f1_scores)
    return try_divide(sum_columns(map(zeroifnull, f1_scores)), n_classes).alias(
        "f1_macro"
    )


def headline_metrics() -> list[Column]:
    """Return the accuracy, macro F1 and log loss aggregates."""
    return [accuracy(), f1_macro(), log_loss()]


def confusion_counts() -> Column:
    """Build the confusion matrix as nested arrays, indexed by true class, then predicted class."""
    true_masks = [col("true_ftr") == code for code in CLASSES]
    pred_masks = [col("pred_ftr") == code for code in CLASSES]
    rows = (
        array(*(count_if(is_true & is_predicted) for is_predicted in pred_masks))
        for is_true in true_masks
    )
    return array(*rows).alias("confusion_matrix")


def class_shares(result_col: str, order: tuple[str, ...] = CLASSES) -> list[Column]:
    """Compute each class's relative frequency as ``share_a``, ``share_d`` and ``share_h``."""
    return [
        fraction_where(col(result_col) == code).alias(f"share_{code.lower()}")
        for code in order
    ]
