"""Tests for per-group AUC across many groups."""

from tests.measuring import capture_stage_metrics
from tests.tables import collect_sorted_tuples
from touchline.operators.auc import class_auc
from touchline.sources.scratch import materialize


def test_grouped_auc_shuffles_unskewed_input_once(spark):
    scored_df = spark.range(900).selectExpr(
        "id % 10 AS league",
        "array('A', 'D', 'H')[int(id / 300)] AS true_ftr",
        "(900 - id) / 1000 AS pred_proba_a",
        "0.1D AS pred_proba_d",
        "id / 1000 AS pred_proba_h",
    )
    scored_df = materialize(scored_df)
    with capture_stage_metrics(spark) as stage_metrics:
        auc_rows = collect_sorted_tuples(
            class_auc(scored_df, ["league"]), "league", "class_name", "roc_auc"
        )
    assert auc_rows == [
        (n, *auc) for n in range(10) for auc in (("A", 1), ("D", 0.5), ("H", 1))
    ]
    assert stage_metrics.rows_shuffled + stage_metrics.rows_written < 1000
