"""Tests for jobs on large CSV input without IDs, where rows are identified only by position."""

import logging
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.running import override_conf
from tests.tables import ODDS_MODEL, write_files
from touchline.jobs.training import train_model
from touchline.models.outcome_model import load_model

N_LINES = 120_000


@pytest.fixture(params=["one split", "many splits", "parts of rising size"])
def table_path(request, spark, tmp_path):
    """Write over 2 MiB of CSV rows with increasing home odds. Exactly the last 20% are draws."""
    results = "HA" * (2 * N_LINES // 5) + "D" * (N_LINES // 5)
    lines = [
        f"{result},{1 + n / 50_000:.5f},3.50,4.00\n" for n, result in enumerate(results)
    ]
    boundaries = (
        [0, 7, 20_000, 50_000, N_LINES] if "parts" in request.param else [0, N_LINES]
    )
    part_files = {
        f"part-{i}.csv": "FTR,AvgH,AvgD,AvgA\n" + "".join(lines[start:end])
        for i, (start, end) in enumerate(pairwise(boundaries))
    }
    input_dir = write_files(tmp_path / "input", part_files)
    assert sum(part.stat().st_size for part in Path(input_dir).iterdir()) > 2 * 2**20
    split_bytes = 200_000 if request.param == "many splits" else 2**30
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        yield input_dir if len(part_files) > 1 else f"{input_dir}/part-0.csv"


def test_training_holds_out_last_20_percent_of_rows(spark, tmp_path, table_path):
    model_path = str(tmp_path / "model")
    metrics = train_model(
        spark, table_path, model_path, str(tmp_path / "metrics.json"), ["avgd"]
    )
    assert (metrics["n_train"], metrics["n_test"]) == (N_LINES * 0.8, N_LINES * 0.2)
    assert metrics["classification_report"]["D"]["support"] == N_LINES * 0.2
    assert load_model(spark, model_path).classes == ["A", "H"]
