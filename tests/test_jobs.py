"""Tests for the training, evaluation and prediction jobs, the end-to-end pipeline and the CLI."""

import json
import random
from pathlib import Path

import pytest

from tests.tables import HEADER, ODDS_MODEL, read_csv_lines, match, write_files
from touchline import cli
from touchline.jobs import end_to_end
from touchline.jobs.evaluation import evaluate_model
from touchline.jobs.training import train_model
from touchline.models.outcome_model import save_model
from touchline.sources.scratch import write_scratch_table
from touchline.sources.tables import create_small_dataframe

HISTORY_SCHEMA = "season string, ftr string, avgh double, avgd double, avga double"


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def model_path(spark, path) -> str:
    save_model(spark, ODDS_MODEL, path("model"))
    return path("model")


def make_season_csv(year: int, unplayed: int = 0) -> str:
    rng = random.Random(year)
    results = [rng.choice("HHDA") for _ in range(25)] + [""] * unplayed
    return HEADER + "".join(
        f"{i + 1}/9/{year},Ash,Elm,1,1,{result},{rng.uniform(1, 5):.2f},3.4,3\n"
        for i, result in enumerate(results)
    )


def test_training_raises_descriptive_errors_for_invalid_input(spark, path):
    def train(history_path: str) -> None:
        train_model(spark, history_path, path("model"), path("metrics.json"))

    one_season_df = create_small_dataframe(
        spark, [("2024/2025", "H", 2.0, 3.0, 4.0)], HISTORY_SCHEMA
    )
    with pytest.raises(FileNotFoundError, match="history not found"):
        train(path("nowhere"))
    with pytest.raises(ValueError, match="avgd, ftr"):
        train(write_scratch_table(one_season_df.drop("ftr", "avgd")))
    with pytest.raises(ValueError, match="no training rows"):
        train(write_scratch_table(one_season_df))


def test_missing_season_falls_back_to_chronological_and_stratified_splits(
    spark, path, caplog
):
    results = "HAHDHAHDHAHDHAHH" + "DDDA"
    rows = [
        (f"2024-08-{n + 1:02}", code, 2.0 + n % 4, 3.0, 4.0)
        for n, code in enumerate(results)
    ]
    history_path = write_scratch_table(
        create_small_dataframe(
            spark, rows[::-1], HISTORY_SCHEMA.replace("season", "match_date")
        )
    )

    train_metrics = train_model(
        spark, history_path, path("model"), path("trained.json")
    )
    assert (train_metrics["split"], train_metrics["n_train"]) == (
        "last_20_percent_as_test",
        16,
    )
    assert list(map(sum, train_metrics["confusion_matrix"])) == [1, 3, 0]
    eval_metrics = evaluate_model(
        spark, history_path, path("model"), path("tested.json"), path("test.csv")
    )
    assert eval_metrics["split"] == "stratified_random_80_20"
    assert eval_metrics["class_distribution_test"] == {"A": 0.25, "D": 0.25, "H": 0.5}
    assert "may include training matches" in caplog.text


def test_evaluation_reports_undefined_auc_as_null(spark, path, model_path):
    rows = [
        ("1", "D", 3.0, 2.5, 3.5),
        ("2", "H", 1.5, 4.0, 6.0),
        ("2", "A", None, 3.5, 3.7),
    ]
    history_path = write_scratch_table(
        create_small_dataframe(
            spark, [*rows, ("3", "X", 1.0, 1.0, 1.0)], HISTORY_SCHEMA
        )
    )
    evaluate_model(
        spark, history_path, model_path, path("metrics.json"), path("test.csv")
    )

    metrics = json.loads(Path(path("metrics.json")).read_text())
    assert metrics["roc_auc_ovr_macro"] is None
    assert metrics["class_distribution_test"] == {"A": 0.5, "H": 0.5}
    assert metrics["confusion_matrix"] == [[0, 0, 1], [0, 0, 0], [0, 0, 1]]
    report = metrics["classification_report"]
    assert list(report) == ["A", "H", "accuracy", "macro avg", "weighted avg"]
    assert report["H"] == {
        "precision": 0.5,
        "recall": 1,
        "f1-score": 2 / 3,
        "support": 1,
    }
    assert report["macro avg"] == {
        "precision": 0.25,
        "recall": 0.5,
        "f1-score": 1 / 3,
        "support": 2,
    }
    assert sorted(read_csv_lines(path("test.csv")))[0].startswith(
        "2,,3.5,3.7,A,H,0.3172"
    )


def test_evaluation_raises_on_empty_test_set(spark, path, model_path):
    history_path = write_scratch_table(
        create_small_dataframe(spark, [("1", "X", 1.0, 1.0, 1.0)], HISTORY_SCHEMA)
    )
    with pytest.raises(ValueError, match="no test rows"):
        evaluate_model(
            spark, history_path, model_path, path("metrics.json"), path("test.csv")
        )


def test_pipeline_resumes_after_failure_and_restarts_on_new_files(
    spark, tmp_path, monkeypatch
):
    csv_texts = {
        "N1_2324.csv": make_season_csv(2023),
        "N1_2425.csv": make_season_csv(2024, unplayed=2),
    }
    input_dir = write_files(tmp_path / "raw", csv_texts)
    output_dir = str(tmp_path / "out")

    def run_with_failing_stages(*stages: str):
        def raise_interrupted(*_):
            raise InterruptedError

        with monkeypatch.context() as patch:
            for stage in stages:
                patch.setattr(end_to_end, stage, raise_interrupted)
            return end_to_end.season_files_to_predictions(spark, input_dir, output_dir)

    with pytest.raises(InterruptedError):
        run_with_failing_stages("evaluate_model")
    assert (
        run_with_failing_stages(
            "history_from_files", "fixtures_from_files", "train_model"
        ).count()
        == 2
    )
    train_metrics, eval_metrics = (
        json.loads(Path(output_dir, f"{stage}_metrics.json").read_text())
        for stage in ("training", "evaluation")
    )
    assert (train_metrics["n_train"], train_metrics["n_test"]) == (25, 25)
    assert train_metrics["log_loss"] == pytest.approx(eval_metrics["log_loss"])

    write_files(tmp_path / "raw", {"N1_2223.csv": make_season_csv(2022)})
    with pytest.raises(InterruptedError):
        run_with_failing_stages("history_from_files")


class TestCommandLine:
    def test_fixtures_then_predictions(self, spark, tmp_path, path, model_path, caplog):
        input_dir = write_files(
            tmp_path / "raw", {"N1_2425.csv": make_season_csv(2024)}
        )
        fixtures = path("fixtures.csv")
        output = path("predictions.csv")
        cli.main(
            ["fixtures", "--files", input_dir, "--round", "3", "--output", fixtures]
        )
        cli.main(
            [
                "predict",
                "--model",
                model_path,
                "--fixtures",
                fixtures,
                "--output",
                output,
            ]
        )
        assert len(read_csv_lines(output)) == 1 + 7
        assert "Wrote 7 predictions" in caplog.text
        assert "pred_proba_h  pred_proba_d  pred_proba_a" in caplog.text

    def test_missing_input_exits_with_error_message(self, spark, path, capsys):
        with pytest.raises(SystemExit, match="1"):
            cli.main(
                ["history", "--files", path("nowhere"), "--output", path("history.csv")]
            )
        assert "season files not found" in capsys.readouterr().err
