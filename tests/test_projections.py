"""Tests for projected standings, Poisson goal probabilities and final position probabilities."""

import math

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.tables import iso_to_date, match, collect_sorted_tuples
from touchline.functions.poisson import result_probabilities
from touchline.operators.forecasts import simulate_final_standings
from touchline.sources.tables import create_small_dataframe


def test_result_probabilities_from_zero_to_extreme_expected_goals(spark):
    moderate_means = [(1.5, 1.1), (0.0, 0.0), (0.0, 2.0), (25.0, 0.1)]
    expected = {
        means: brute_force.compute_poisson_probabilities(*means)
        for means in moderate_means
    }
    p_draw = 1 / math.sqrt(4 * math.pi * 1e8)
    expected |= {
        (1e9, 3.0): (0, 0, 1),
        (1e8, 1e8): ((1 - p_draw) / 2, p_draw, (1 - p_draw) / 2),
    }
    means_df = create_small_dataframe(
        spark, [*expected, (None, 1.0)], "home double, away double"
    )
    *actual, null_input_result = (
        row[0]
        for row in means_df.select(result_probabilities("home", "away")).collect()
    )
    np.testing.assert_allclose(actual, list(expected.values()), rtol=1e-6)
    assert null_input_result is None


@pytest.fixture(scope="module")
def last_round(spark):
    """Return standings and forecasts with Ash vs Elm still to play.

    Fir and Yew are level on points and all tiebreakers, and cannot catch either team.
    """
    teams = [("Ash", 9, 5, 5), ("Elm", 6, 9, 1), ("Fir", 1, 2, 2), ("Yew", 1, 2, 2)]
    standings_df = create_small_dataframe(
        spark,
        [*(("N1", "now", *team) for team in teams), ("S1", "now", "Oak", 0, 0, 0)],
        "league string, season string, team string, points bigint, gf bigint, ga bigint",
    )
    games = [("N1", "Ash", "Elm")] * 2 + [("N1", "Fir", "Fir"), ("N1", "Fir", "Guest")]
    games += [("S1", "Oak", "Guest"), ("W1", "Ash", "Elm")]
    forecasts_df = create_small_dataframe(
        spark,
        [
            (n, *game, "now", iso_to_date("2025-05-01"), "H", 0.3, 0.2, 0.5)
            for n, game in enumerate(games)
        ],
        """row_id bigint, league string, home_team string, away_team string, season string,
           match_date date, pred_ftr string,
           pred_proba_a double, pred_proba_d double, pred_proba_h double""",
    )
    return standings_df, forecasts_df


def test_position_probabilities_reflect_remaining_fixture_regardless_of_partitioning(
    last_round,
):
    probabilities = collect_sorted_tuples(
        simulate_final_standings(*last_round), "team", "place", "n_open", "probability"
    )
    assert len(probabilities) == 4 * 4
    assert [row for row in probabilities if row[3]] == [
        ("Ash", 1, 1, approx(0.7, abs=0.015)),
        ("Ash", 2, 1, approx(0.3, abs=0.015)),
        ("Elm", 1, 1, approx(0.3, abs=0.015)),
        ("Elm", 2, 1, approx(0.7, abs=0.015)),
        ("Fir", 3, 0, 1),
        ("Yew", 3, 0, 1),
    ]
    rerun_df = simulate_final_standings(*(df.repartition(3) for df in last_round))
    assert (
        collect_sorted_tuples(rerun_df, "team", "place", "n_open", "probability")
        == probabilities
    )
