"""Tests for the blockwise Colley ratings solver."""

import pytest

from tests import brute_force
from tests.leagues import generate_connected_leagues
from tests.measuring import capture_stage_metrics
from tests.tables import season_rows, collect_sorted_tuples
from touchline.operators.cleaning import clean_matches
from touchline.operators.season_ratings import colley_ratings


def test_only_multi_league_teams_are_materialized_each_iteration(spark):
    rows = generate_connected_leagues()
    matches = clean_matches(season_rows(spark, rows))
    with capture_stage_metrics(spark) as stage_metrics:
        actual = dict(collect_sorted_tuples(colley_ratings(matches), "team", "rating"))
    expected = brute_force.compute_colley_ratings(matches.toArrow().to_pandas())
    assert actual == pytest.approx(dict(expected), abs=1e-6)
    assert stage_metrics.rows_written < 2 * len(rows)
