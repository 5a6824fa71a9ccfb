"""Tests for history and score I/O when evaluating a model on data without seasons."""

import pytest

from tests import brute_force
from tests.measuring import capture_stage_metrics
from tests.tables import ODDS_MODEL, collect_sorted_tuples
from touchline.jobs.evaluation import evaluate_model
from touchline.models.outcome_model import save_model
from touchline.operators.splits import split_stratified
from touchline.schema import PROBABILITY_BY_CLASS
from touchline.sources.scratch import materialize, write_scratch_table
from touchline.sources.tables import read_table

RESULT_EXPR = "array('A', 'D', 'H')[int(id % 7 % 3)] AS ftr"


def test_evaluation_scans_history_three_times_and_materializes_scores_once(
    spark, tmp_path
):
    n_rows, n_test = 5000, 1000
    odds_exprs = "nullif(id % 50, 0) / 10 AS avgh", "3.5D AS avgd", "4D AS avga"
    history_path = write_scratch_table(
        spark.range(n_rows).selectExpr("id AS row_id", RESULT_EXPR, *odds_exprs)
    )
    model_path, metrics_path, predictions_path = (
        f"{tmp_path}/{name}" for name in ("m", "m.json", "test.csv")
    )
    save_model(spark, ODDS_MODEL, model_path)
    with capture_stage_metrics(spark) as stage_metrics:
        metrics = evaluate_model(
            spark, history_path, model_path, metrics_path, predictions_path
        )
    predictions = read_table(spark, predictions_path).toPandas()
    auc_scores = [
        brute_force.compute_roc_auc_and_ap(
            (predictions.true_ftr == label).values, predictions[column].values
        )[0]
        for label, column in PROBABILITY_BY_CLASS.items()
    ]
    assert metrics["n_test"] == len(predictions) == n_test
    assert metrics["roc_auc_ovr_macro"] == pytest.approx(
        sum(auc_scores) / len(auc_scores)
    )
    assert stage_metrics.rows_read < 3 * n_rows + 5 * n_test
    assert stage_metrics.rows_written < 3 * n_test


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
@pytest.mark.usefixtures("tiny_slices")
def test_stratified_split_of_null_and_duplicate_ids_is_independent_of_slicing(
    spark, monkeypatch, n_rows
):
    df = materialize(
        spark.range(n_rows).selectExpr("nullif(id % 5, 0) AS row_id", RESULT_EXPR)
    )
    with monkeypatch.context() as patch:
        patch.setattr("touchline.operators.splits._MAX_UNCUT_DRAWS", 0)
        sliced_rows = collect_sorted_tuples(split_stratified(df).rows)
    assert collect_sorted_tuples(split_stratified(df).rows) == sliced_rows
    assert len(sliced_rows) == n_rows
