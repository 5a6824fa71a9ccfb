"""Classification reports over scored matches: ``true_ftr``, ``pred_ftr`` and ``pred_proba_*``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from touchline.functions.metrics import class_counts, confusion_counts, headline_metrics
from touchline.operators.auc import class_auc, macro_auc
from touchline.schema import CLASSES

MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"
REPORT_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count the matches for every pair of true and predicted results, including zero counts."""
    classes = lit(list(CLASSES))
    return (
        scored_df.agg(confusion_counts())
        .select(posexplode("confusion_matrix").alias("truth", "cells"))
        .select("truth", posexplode("cells").alias("guess", "n_matches"))
        .select(
            get(classes, "truth").alias("true_ftr"),
            get(classes, "guess").alias("pred_ftr"),
            "n_matches",
        )
    )


def class_report(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each class in the labels or predictions.

    A zero denominator gives 0. Two extra rows hold the macro and support-weighted averages.
    """
    per_class = array(*(struct(lit(code), *class_counts(code)) for code in CLASSES))
    support = col("support")
    predicted = col("predicted")
    true_positives = col("hits")
    ratios = [
        (true_positives, predicted),
        (true_positives, support),
        (2 * true_positives, support + predicted),
    ]
    # Each class contributes to three report rows: its own and the two averages.
    weights = create_map(
        "code", lit(1), lit(MACRO_AVERAGE), lit(1), lit(WEIGHTED_AVERAGE), support
    )
    weight = col("weight")
    means = (
        (F.sum(weight * zeroifnull(try_divide(*ratio))) / F.sum(weight)).alias(name)
        for name, ratio in zip(REPORT_SCORES, ratios, strict=True)
    )
    return (
        scored_df.agg(per_class.alias("classes"))
        .select(inline("classes").alias("code", "support", "predicted", "hits"))
        .filter(support + predicted > 0)
        .select("*", explode(weights).alias("class_name", "weight"))
        .groupBy("class_name")
        .agg(*means, F.sum(support).alias("support"))
    )


def metrics_by(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute headline metrics and macro ROC AUC per group. Scans ``scored_df`` several times."""
    # Struct equality is null-safe, so groups with a null league or season still match in the join.
    join_key = struct(*group_cols)
    metrics_df = scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_matches"), *headline_metrics()
    )
    auc_df = macro_auc(class_auc(scored_df, group_cols), group_cols).select(
        join_key.alias("group"), "roc_auc_ovr_macro"
    )
    return metrics_df.withColumn("group", join_key).join(auc_df, "group").drop("group")
