"""Tests for team ratings on a skewed season, covering both results and execution."""

import random
import re

import numpy as np
import pytest

from tests import brute_force
from tests.tables import match, season_rows, collect_sorted_tuples
from touchline.operators.cleaning import clean_matches
from touchline.operators.elo import elo_ratings
from touchline.operators.season_ratings import attack_defence_ratings, colley_ratings
from touchline.sources.files import Location
from touchline.sources.scratch import materialize, create_scratch_dir


@pytest.fixture(scope="module")
def matches(spark):
    """Return a season skewed towards one away team in September, plus two invalid rows."""
    rng = random.Random(5)
    rows = [
        match("1/8/24", "Ash", "Ash", 1, 0, "H"),
        match("1/8/24", "Ash", "Elm", -1, None, "X"),
    ]
    for month in [8] * 10 + [9] * 120 + [10, 11, 12] * 6:
        home, away = rng.sample(["Ash", "Birch", "Cedar"], 2)
        score = rng.randrange(4), rng.randrange(3), rng.choice("HHDA")
        rows.append(
            match(f"9/{month}/24", home, "Guest" if month == 9 else away, *score)
        )
    return materialize(clean_matches(season_rows(spark, rows)))


@pytest.fixture
def games(matches):
    return matches.where("row_id > 1").toArrow().to_pandas()


def test_elo_matches_reference_with_skewed_months(matches, games, tiny_slices):
    expected = [
        (row_id, *ratings)
        for row_id, ratings in sorted(brute_force.compute_elo_ratings(games).items())
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(elo_ratings(matches)), expected, rtol=1e-12
    )


def test_colley_matches_reference_with_skewed_opponents(matches, games, tiny_slices):
    actual = dict(collect_sorted_tuples(colley_ratings(matches), "team", "rating"))
    assert actual == pytest.approx(
        dict(brute_force.compute_colley_ratings(games)), abs=1e-6
    )


def test_attack_defence_ratings_clean_up_intermediate_tables(spark, matches, games):
    scratch_root = Location(spark, create_scratch_dir(spark).rpartition("/")[0])
    initial_count = scratch_root.count("*")
    actual = collect_sorted_tuples(
        attack_defence_ratings(matches), "team", "attack", "defence"
    )
    expected = brute_force.compute_attack_defence_ratings(games).sort_index()
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=2e-4)
    assert scratch_root.count("*") - initial_count <= 4


@pytest.mark.parametrize("rate", [elo_ratings, colley_ratings])
def test_plans_avoid_python_udfs_and_single_partition_stages(
    matches, rate, monkeypatch, capsys
):
    original_write = type(matches).write.fget

    def explain_and_get_writer(df):
        df.explain()
        return original_write(df)

    monkeypatch.setattr(type(matches), "write", property(explain_and_get_writer))
    rate(matches).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 5
    assert not re.search("SinglePartition|Coalesce|Python|Pandas|InArrow", plans)


@pytest.mark.parametrize("rate", [elo_ratings, colley_ratings, attack_defence_ratings])
def test_ratings_are_empty_without_valid_matches(matches, rate):
    assert rate(matches.where("row_id <= 1")).isEmpty()
