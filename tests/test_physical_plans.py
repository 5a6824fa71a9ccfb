"""Tests for the physical plan properties that performance at scale depends on."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.tables import ODDS_MODEL
from touchline.operators.history import build_history
from touchline.plans import features, inputs


@pytest.fixture(scope="module")
def data_dir(data_dir) -> str:
    """Use the largest dataset so that plans cannot rely on small-input optimisations."""
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture
def plan_of(capsys):
    """Return a helper that gets a query's plan, asserting no Python UDFs or nested-loop joins."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
        return plan

    return explain


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        features.split_chronological,
        features.split_stratified,
    ],
)
def test_split_plan_has_one_scan_and_no_shuffle(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 0)


def test_history_plan_has_one_scan_two_shuffles_and_no_join(spark, data_dir, plan_of):
    history_df = build_history(inputs.load_matches(spark, data_dir))
    plan = plan_of(history_df.select("ftr", "home_rest_days", "away_rest_days"))
    assert [count(node, plan) for node in ("Scan", "Sort", "Exchange")] == [1, 2, 2]
    assert "Join" not in plan
    assert not re.search("ReadSchema: .*(remarks|avgh|fthg)", plan)
