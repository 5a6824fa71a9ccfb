"""Tests for preprocessing and for model fitting, persistence and scoring."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.brute_force import CLASSES, Logreg, last_season_split, softmax
from tests.running import override_conf
from tests.tables import ODDS_MODEL, collect_sorted_tuples
from touchline import settings
from touchline.jobs.training import train_per_league
from touchline.models.comparison import rank_models
from touchline.models.joint_fit import Candidate, fit_candidates
from touchline.models.logistic import TrainingSet, fit_logreg
from touchline.models.model_per_row import score_with_all_models
from touchline.models.outcome_model import (
    OutcomeModel,
    load_model,
    save_model,
    to_model_table,
    with_predictions,
)
from touchline.models.preprocessing import feature_statistics
from touchline.models.temperature import COLDEST, HOTTEST, fit_temperatures
from touchline.schema import ODDS_COLUMNS, PROBABILITY_COLUMNS
from touchline.sources.scratch import write_scratch_table
from touchline.sources.tables import create_small_dataframe


def generate_matches(n_matches: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    odds = rng.uniform(1, 6, (n_matches, 3)).round(1)
    labels = [rng.choice(CLASSES, p=p) for p in softmax(-odds[:, ::-1] / 2)]
    matches_pdf = pd.DataFrame(
        np.where(rng.random(odds.shape) < 0.1, np.nan, odds), columns=ODDS_COLUMNS
    )
    return matches_pdf.assign(
        ftr=list(map(str, labels)), season=rng.choice(list("123"), n_matches)
    )


def get_weight_matrix(model: OutcomeModel) -> np.ndarray:
    return np.array([model.intercepts, *(term.weights for term in model.features)])


def test_scoring_imputes_missing_values_and_handles_extreme_odds(spark):
    expected = {
        (1.5, 4.0, 6.0): (0.015084, 0.074714, 0.910202),
        (3.0, 2.5, 3.5): (0.349531, 0.448807, 0.201662),
        (None, math.nan, -math.inf): (0.317271, 0.314114, 0.368616),
        (1.7e308, 1.7e308, -1.7e308): (1, 0, 0),
        (1e301, 3.0, 1e305): (0, 0, 1),
        (1e305, 3.0, 1e301): (1, 0, 0),
    }
    fixtures_df = create_small_dataframe(
        spark, expected, "avgh double, avgd double, avga double"
    )
    fixtures_df = fixtures_df.selectExpr(
        "*", "monotonically_increasing_id() AS position"
    )
    table_scores_df = score_with_all_models(
        fixtures_df, to_model_table(spark, [ODDS_MODEL]), ODDS_COLUMNS
    )
    for scored_df in (
        ODDS_MODEL.predict(fixtures_df),
        with_predictions(table_scores_df),
    ):
        probabilities = (
            scored_df.orderBy("position").select(*PROBABILITY_COLUMNS).collect()
        )
        np.testing.assert_allclose(probabilities, list(expected.values()), atol=1e-6)


def test_ranks_and_recalibrates_hundreds_of_models_from_model_table(spark):
    biased_models = [
        OutcomeModel(f"{n:03}", list("ADH"), [0, 0, n / 100], [])
        for n in range(10, 210)
    ]
    models_df = to_model_table(
        spark, [*biased_models, OutcomeModel("no draws", list("AH"), [0, 0], [])]
    )
    results_df = create_small_dataframe(
        spark, zip("HHAD", [2.0] * 4, strict=True), "ftr string, avgh double"
    )

    test_df = results_df.withColumnRenamed("ftr", "true_ftr")
    ranking = collect_sorted_tuples(
        rank_models(test_df, models_df, ["avgh"]), "place", "model_name", "log_loss"
    )
    assert [rank for rank, _, _ in ranking] == list(range(1, 202))
    assert ranking[0][1:] == ("069", approx(1.5 * math.log(2), abs=1e-5))
    assert ranking[-1][1:] == ("no draws", approx((3 + 52) / 4 * math.log(2)))
    temperatures = fit_temperatures(results_df, models_df, ["avgh"])
    assert temperatures.pop("no draws") > 0
    assert temperatures == approx(
        {m.model_name: m.intercepts[2] / math.log(2) for m in biased_models}
    )


def test_model_table_scoring_raises_on_missing_feature_columns(spark):
    df = create_small_dataframe(spark, [(2.0,)], "avgh double")
    models_df = to_model_table(spark, [ODDS_MODEL])
    with pytest.raises(Exception, match="fixed needs the missing columns avgd avga"):
        score_with_all_models(df, models_df, ["avgh"]).collect()


def test_model_save_load_round_trip(spark, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="model not found"):
        load_model(spark, path)
    save_model(spark, ODDS_MODEL, path)
    assert load_model(spark, path) == ODDS_MODEL
    with pytest.raises(FileNotFoundError, match="other"):
        load_model(spark, path, "other")


def test_feature_statistics_are_exact(spark):
    rows = [
        (value, 0.1 if value else None, None) for value in (1.0, 2.0, 3.0, 10.0, None)
    ]
    df = create_small_dataframe(
        spark, rows, "spread double, constant double, absent double"
    )
    absent, constant, spread = collect_sorted_tuples(feature_statistics(df, df.columns))
    assert absent == ("absent", 5, None, None, None)
    assert constant == ("constant", 1, 0.1, 0.1, 1)
    assert spread == ("spread", 1, 2.5, approx(3.7), approx(3.218695))


@pytest.mark.parametrize(
    "features",
    [
        ["avgh", "constant", "copy"],
        ["avgh", "absent"],
        [*ODDS_COLUMNS, "constant", "absent", "copy"],
    ],
    ids=["merged rows", "merged rows with a gap", "whole table"],
)
def test_balanced_fit_handles_constant_missing_and_duplicate_features(spark, features):
    matches_pdf = generate_matches(300, 1).assign(
        constant=2.0, absent=np.nan, copy=lambda pdf: pdf.avgh
    )
    training_set = TrainingSet.of(spark.createDataFrame(matches_pdf), features)
    model = fit_logreg(training_set, "balanced", c=0.5, balanced=True)

    assert model.feature_names == [name for name in features if name != "absent"]
    expected = Logreg.fit(matches_pdf, features, c=0.5, balanced=True).weights
    np.testing.assert_allclose(get_weight_matrix(model), expected, atol=1e-5)


def test_joint_fit_matches_reference_weights_with_outlier(spark):
    matches_pdf = generate_matches(300, 1)
    matches_pdf.loc[7, "avga"] = 1e5
    training_set = TrainingSet.of(spark.createDataFrame(matches_pdf), ODDS_COLUMNS)
    candidates = [
        Candidate(str(c), training_set.class_sizes, training_set.scalings, c)
        for c in (0.01, 10)
    ]
    for candidate, model in zip(
        candidates, fit_candidates(training_set.rows, candidates), strict=True
    ):
        expected = Logreg.fit(matches_pdf, ODDS_COLUMNS, candidate.c).weights
        np.testing.assert_allclose(get_weight_matrix(model), expected, atol=1e-7)


@pytest.mark.parametrize("seen", ["H", "AH"])
def test_class_missing_from_training_is_never_predicted(spark, seen):
    matches_df = spark.createDataFrame(generate_matches(60, 2)).where(
        f"contains('{seen}', ftr)"
    )
    model = fit_logreg(TrainingSet.of(matches_df, ["avgh"]), "partial")
    assert model.classes == list(seen)
    probabilities = np.array(
        model.predict(matches_df).select(*PROBABILITY_COLUMNS).collect()
    )
    assert not probabilities[:, 1].any()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_train_per_league_handles_small_large_and_untrainable_leagues(spark, tmp_path):
    leagues = {
        "large": generate_matches(400, 3),
        "also large": generate_matches(300, 4),
        "small": generate_matches(60, 5),
        "no odds": generate_matches(60, 6).assign(
            avgh=np.nan, avgd=np.nan, avga=np.nan
        ),
        "no draws": generate_matches(60, 7).query("ftr != 'D' or season == '3'"),
        "one season": generate_matches(60, 8).assign(season="1"),
    }
    history_pdf = pd.concat(leagues, names=["league"]).reset_index("league")
    history_path = write_scratch_table(
        spark.createDataFrame(history_pdf.assign(row_id=range(len(history_pdf))))
    )
    models_path = str(tmp_path / "models")
    with override_conf(spark, {settings.MAX_TASK_ROWS: 100}):
        report_df = train_per_league(
            spark, history_path, models_path, str(tmp_path / "metrics")
        )
    losses = dict(collect_sorted_tuples(report_df, "league", "log_loss"))

    assert losses.pop("no draws") is None
    assert losses.pop("one season") is None
    for league, loss in losses.items():
        train_pdf, test_pdf = last_season_split(leagues[league])
        expected = Logreg.fit(train_pdf, ODDS_COLUMNS)
        assert loss == approx(expected.measure(test_pdf)["log_loss"])
        reloaded = load_model(spark, models_path, league)
        np.testing.assert_allclose(
            get_weight_matrix(reloaded), expected.weights, atol=1e-6
        )


def test_fitted_temperatures_stay_within_bounds(spark):
    results_df = create_small_dataframe(spark, zip("HHHH"), "ftr string")
    models = [
        OutcomeModel(name, list("ADH"), [0.0, 0.0, home_intercept], [])
        for name, home_intercept in {"right": 0.1, "wrong": -1.0, "blank": 0.0}.items()
    ]
    expected = {"right": COLDEST, "wrong": HOTTEST, "blank": 1}
    assert fit_temperatures(results_df, to_model_table(spark, models), []) == approx(
        expected
    )
