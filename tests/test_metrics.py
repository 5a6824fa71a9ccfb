"""Tests for metrics on small prediction sets that can be verified by hand."""

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.tables import collect_sorted_tuples
from touchline.functions.metrics import headline_metrics, log_loss, match_log_loss
from touchline.functions.probabilities import (
    pred_confidence,
    pred_margin,
    predict_label,
)
from touchline.operators import diagnostics
from touchline.operators.auc import approx_class_auc, class_auc, macro_auc
from touchline.operators.bootstrap import metric_intervals
from touchline.operators.evaluation import class_report, confusion_matrix
from touchline.sources.tables import create_small_dataframe

PREDICTIONS = [
    ("A", 0.6, 0.2, 0.2),
    ("A", 0.3, 0.2, 0.5),
    ("D", 0.3, 0.3, 0.4),
    ("D", 0.4, 0.2, 0.4),
    ("H", 0.1, 0.2, 0.7),
    ("H", 0.2, 0.3, 0.5),
]


def create_scored_df(spark, predictions=PREDICTIONS):
    schema = """row_id bigint, true_ftr string,
                pred_proba_a double, pred_proba_d double, pred_proba_h double"""
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(predictions)]
    return create_small_dataframe(spark, indexed_rows, schema).withColumn(
        "pred_ftr", predict_label()
    )


def test_tied_probabilities_predict_first_class_with_zero_margin(spark):
    rows = (
        create_scored_df(spark)
        .select("pred_ftr", pred_confidence(), pred_margin())
        .collect()
    )
    assert [row[0] for row in rows] == list("AHHAHH")
    assert [row[1] for row in rows] == [0.6, 0.5, 0.4, 0.4, 0.7, 0.5]
    assert [row[2] for row in rows] == approx([0.4, 0.2, 0.1, 0, 0.5, 0.2])


def test_headline_metrics(spark):
    metrics = create_scored_df(spark).agg(*headline_metrics()).first()
    assert tuple(metrics) == approx((0.5, 0.388889, 0.929672), abs=1e-6)


def test_confusion_matrix_includes_zero_count_cells(spark):
    cells = collect_sorted_tuples(confusion_matrix(create_scored_df(spark)))
    assert [count for *_, count in cells] == [1, 0, 1, 1, 0, 1, 0, 0, 2]


def test_class_report_computes_macro_and_weighted_averages(spark):
    report_df = class_report(create_scored_df(spark, PREDICTIONS[:2] + PREDICTIONS[3:]))
    expected = {"A": 0.5, "D": 0, "H": 0.8, "macro avg": 1.3 / 3, "weighted avg": 0.52}
    assert dict(collect_sorted_tuples(report_df, "class_name", "f1_score")) == approx(
        expected
    )


def test_auc_gives_half_credit_for_tied_scores(spark):
    auc_rows = collect_sorted_tuples(
        class_auc(create_scored_df(spark)), "class_name", "roc_auc", "average_precision"
    )
    assert [row[1] for row in auc_rows] == approx([0.8125, 0.625, 0.9375])
    assert [row[2] for row in auc_rows] == approx([0.75, 5 / 12, 5 / 6])


def test_macro_metrics_handle_missing_class(spark):
    no_draws_df = create_scored_df(spark, PREDICTIONS[:1] + PREDICTIONS[4:])
    assert tuple(macro_auc(class_auc(no_draws_df)).first()) == (None, approx(2 / 3))
    assert no_draws_df.agg(*headline_metrics()).first().f1_macro == 1


def test_log_loss_is_finite_when_true_class_has_zero_probability(spark):
    misclassified_df = create_scored_df(spark, [("A", 0.0, 0.0, 1.0)])
    assert misclassified_df.agg(log_loss()).first()[0] == approx(52 * np.log(2))


def test_log_loss_raises_on_unknown_label(spark):
    with pytest.raises(Exception, match="must be H, D or A"):
        create_scored_df(spark, [("X", 0.2, 0.3, 0.5)]).agg(log_loss()).first()


def test_thresholds_are_inclusive(spark):
    curves_df = diagnostics.threshold_curves(
        create_scored_df(spark, [("A", 0.57, 0.14, 0.29)])
    )
    positives = curves_df.filter("n_true_positive + n_false_positive > 0").groupBy(
        "class_name"
    )
    assert dict(positives.max("threshold_permille").collect()) == {
        "A": 570,
        "D": 140,
        "H": 290,
    }


def test_fixed_size_reports_return_all_rows_for_empty_input(spark):
    empty_df = create_scored_df(spark, [])
    assert (
        diagnostics.accuracy_by_margin(empty_df).filter("n_matches = 0").count() == 20
    )
    assert collect_sorted_tuples(class_auc(empty_df)) == [
        (code, 0, 0, None, 0) for code in "ADH"
    ]


def test_approx_auc_stays_within_error_bound_when_scores_share_one_bin(spark):
    rng = np.random.default_rng(3)
    labels = rng.choice(list("ADH"), 300)
    probabilities = 1 / 3 + 1e-7 * (
        brute_force.one_hot(labels) + rng.normal(size=(300, 3))
    )
    rows = list(zip(labels.tolist(), *probabilities.T.tolist(), strict=True))
    for (code, *_, roc_auc, avg_precision), scores in zip(
        collect_sorted_tuples(approx_class_auc(create_scored_df(spark, rows))),
        probabilities.T,
        strict=True,
    ):
        assert (roc_auc, avg_precision) == approx(
            brute_force.compute_roc_auc_and_ap(labels == code, scores), abs=0.002
        )


def test_bootstrap_intervals_are_independent_of_partitioning(spark):
    df = create_scored_df(spark, PREDICTIONS * 900).withColumn("loss", match_log_loss())
    df = df.withColumn("baseline_loss", df.loss + 0.1)
    first_df, second_df = (metric_intervals(df.repartition(n)) for n in (1, 5))
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
