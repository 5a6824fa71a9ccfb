"""Resumable five-stage pipeline from season files to predictions for all unplayed fixtures."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.evaluation import evaluate_model
from touchline.jobs.fixtures import fixtures_from_files
from touchline.jobs.history import history_from_files
from touchline.jobs.prediction import predict_fixtures
from touchline.jobs.training import train_model
from touchline.operators.fixtures import Selection
from touchline.sources.files import Location
from touchline.sources.tables import read_table

log = logging.getLogger(__name__)

_STARTED_MARKER = "started"


def season_files_to_predictions(
    spark: SparkSession, files_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Build the history and fixtures, train and evaluate the odds model, and score the fixtures.

    Each stage reads upstream outputs from ``output_path``. A rerun resumes at the first incomplete
    stage if the input files are unchanged, and restarts from the beginning otherwise. Returns the
    predictions read back from storage.
    """
    version = (
        f"{Location(spark, files_path).require('season files').fingerprint()} {strict=}"
    )
    stages = _StageCheckpoints(spark, f"{output_path}/progress", version)
    history_path = f"{output_path}/history.csv"
    fixtures_path = f"{output_path}/fixtures.csv"
    model_path = f"{output_path}/model"
    predictions_path = f"{output_path}/predictions.csv"
    train_outputs = [model_path, f"{output_path}/training_metrics.json"]
    eval_outputs = [
        f"{output_path}/evaluation_metrics.json",
        f"{output_path}/test_predictions.csv",
    ]
    unplayed = Selection(unplayed_only=True)

    stages.run(
        "history",
        [history_path],
        lambda: history_from_files(spark, files_path, history_path, strict),
    )
    stages.run(
        "fixtures",
        [fixtures_path],
        lambda: fixtures_from_files(spark, files_path, fixtures_path, unplayed),
    )
    stages.run(
        "training",
        train_outputs,
        lambda: train_model(spark, history_path, *train_outputs),
    )
    stages.run(
        "evaluation",
        eval_outputs,
        lambda: evaluate_model(spark, history_path, model_path, *eval_outputs),
    )
    stages.run(
        "prediction",
        [predictions_path],
        lambda: predict_fixtures(spark, model_path, fixtures_path, predictions_path),
    )
    return read_table(spark, predictions_path, "predictions")


class _StageCheckpoints:
    """Tracks the input version each stage has completed, using one marker file per stage."""

    def __init__(self, spark: SparkSession, folder: str, version: str):
        self._spark = spark
        self._folder = folder
        self._version = version
        self._has_run_any = False

    def run(
        self, name: str, output_paths: list[str], stage_fn: Callable[[], object]
    ) -> None:
        """Run a stage, skipping it if it and all upstream stages are already complete."""
        marker = Location(self._spark, f"{self._folder}/{name}")
        is_done = (
            marker.exists()
            and marker.read_text() == self._version
            and all(Location(self._spark, path).exists() for path in output_paths)
        )
        if is_done and not self._has_run_any:
            log.info("Skipping the %s stage, which is already done", name)
            return
        self._has_run_any = True
        marker.write_text(_STARTED_MARKER)
        stage_fn()
        marker.write_text(self._version)
