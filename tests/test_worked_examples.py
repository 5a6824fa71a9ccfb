"""Query tests on a small league, with all expected values calculated by hand."""

import math
from dataclasses import replace

import pytest
from pytest import approx

from tests.running import parametrize_queries, run_selected_queries
from tests.tables import iso_to_date, match, season_rows, update, create_updates_df
from touchline.models.outcome_model import OutcomeModel, Term, to_model_table
from touchline.plans import evaluation, features, fixtures, quality
from touchline.sources.tables import create_small_dataframe

ROWS = [
    match("1/5/24", "Ash", "Elm", 2, 0, "H", odds=(2.0, 4.0, 4.0)),
    match("8/5/24", "Elm", "Ash", 1, 1, "D", odds=(4.0, 4.0, 2.0)),
    match("1/8/24", "Ash", "Elm", 9, 9, "D"),
    match("1/8/24", "Ash", "Elm", 0, 1, "A", odds=(2.0, 4.0, 4.0)),
    match("5/8/24", "Fir", "Ash", None, 2, "H", odds=(3.0, 3.0, 3.0)),
    match("15/8/24", "Elm", "Fir", 3, 1, "H", odds=(1.0, 4.0, 4.0)),
    match("1/9/24", "Fir", "Elm"),
    match("8/9/24", "Ash", "Fir"),
    match("9/9/24", "Elm", "Ash"),
    match("31/9/24", "Elm", "Ash", 0, 0, "D"),
]
UPDATES = [
    update(1, "2024-09-02", match("2024-09-01", "Fir", "Elm", 1, 0, "H")),
    update(2, "2024-09-03", match("01/09/2024", "Fir", "Elm", 1, 1, "D")),
    update(3, "2024-09-03", match("8/9/24", "Ash", "Fir"), withdrawn=True),
]
REQUESTS = [
    ("all.csv", 1, None, None, False),
    ("all.csv", 2, None, None, False),
    ("all.csv", 0, None, None, False),
    ("all.csv", None, "2024-08-01", "2024-08-05", False),
    ("all.csv", None, "2024-08-01", None, False),
    ("all.csv", None, None, None, True),
    ("all.csv", 1, None, None, True),
    ("ALL.csv", 1, None, None, False),
]
REQUEST_SCHEMA = """request_id bigint, file_name string, round_no int, date_from string,
                    date_to string, unplayed_only boolean"""

# The odds-only model always predicts 0.25, 0.25 and 0.5 for A, D and H. The full model uses the
# same intercepts, but each day of home rest below seven doubles the weight of an away win.
INTERCEPT_ONLY_MODEL = OutcomeModel(
    "odds_only", list("ADH"), [0.0, 0.0, math.log(2)], []
)
REST_DAYS_TERM = Term("home_rest_days", 7.0, 7.0, 1.0, [-math.log(2), 0.0, 0.0])


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    tables = {
        "season_rows": season_rows(spark, ROWS),
        "match_updates": create_updates_df(spark, UPDATES),
        "fixture_requests": create_small_dataframe(
            spark, [(n, *r) for n, r in enumerate(REQUESTS)], REQUEST_SCHEMA
        ),
        "saved_models": to_model_table(
            spark,
            [
                INTERCEPT_ONLY_MODEL,
                replace(
                    INTERCEPT_ONLY_MODEL,
                    model_name="form_odds",
                    features=[REST_DAYS_TERM],
                ),
            ],
        ),
    }
    folder = tmp_path_factory.mktemp("worked")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return run_selected_queries(request, spark, str(folder))


@pytest.fixture
def values(runs, query):
    """Select result columns by their space-separated names and return the rows as sorted tuples."""

    def select(column_names: str) -> list[tuple]:
        table = runs[query].result().select(column_names.split())
        sorted_table = table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )
        return [tuple(row.values()) for row in sorted_table.to_pylist()]

    return select


@parametrize_queries(quality.round_integrity)
def test_round_with_nine_matches_and_three_teams_fails_integrity_check(values):
    assert values("round_no n_matches n_teams first_date last_date is_sound") == [
        (1, 9, 3, iso_to_date("2024-05-01"), iso_to_date("2024-09-09"), False)
    ]


@parametrize_queries(quality.duplicate_matches)
def test_duplicates_with_different_scores_are_flagged_as_conflicting(values):
    assert values("n_rows n_files first_row_id last_row_id is_conflicting") == [
        (2, 1, 2, 3, True)
    ]


@parametrize_queries(quality.season_file_quality)
def test_file_quality(values):
    counts = values(
        "n_rows n_bad_date n_kept n_no_goals n_contradictory n_no_odds n_bad_odds"
    )
    assert counts == [(10, 1, 6, 1, 0, 1, 1)]


@parametrize_queries(quality.season_summary)
def test_season_summary(values):
    assert values("season n_matches n_with_odds n_teams last_date is_test") == [
        ("2023/2024", 2, 2, 2, iso_to_date("2024-05-08"), False),
        ("2024/2025", 4, 3, 3, iso_to_date("2024-08-15"), True),
    ]


@parametrize_queries(quality.class_distribution)
def test_class_distribution_omits_absent_classes(values):
    shares = [row[1:] for row in values("season ftr share")]
    assert shares == [("D", 0.5), ("H", 0.5), ("A", 0.25), ("D", 0.25), ("H", 0.5)]


@parametrize_queries(fixtures.fixtures_for_requests)
def test_each_valid_request_returns_matching_fixtures(values):
    row_ids_by_request = {0: range(9), 3: (2, 3, 4), 5: (6, 7, 8)}
    assert values("request_id row_id") == [
        (n, row_id) for n, row_ids in row_ids_by_request.items() for row_id in row_ids
    ]


@parametrize_queries(fixtures.check_fixture_requests)
def test_request_status_reports_first_failed_check(values):
    assert [row[1:] for row in values("request_id status n_selected")] == [
        ("ok", 9),
        ("no_matches", 0),
        ("bad_round", 0),
        ("ok", 3),
        ("bad_window", 0),
        ("ok", 3),
        ("selector_count", 0),
        ("file_not_found", 0),
    ]


@parametrize_queries(features.feature_drift)
def test_home_odds_drift_between_train_and_test(values):
    rows = values(
        "feature train_null_share test_null_share train_mean test_mean ks_distance"
    )
    assert len(rows) == 11
    assert ("avgh", 0, 0.25, 3, 2, 0.5) in rows


@parametrize_queries(features.feature_correlations)
def test_correlations_use_pairwise_complete_rows(values):
    rows = values("variable_a variable_b n_pairs correlation")
    assert len(rows) == 66
    assert ("avga", "avgh", 5, approx(-3.8 / math.sqrt(3.2 * 5.2))) in rows


@parametrize_queries(features.rest_effect)
def test_rest_effect_groups_by_rest_day_buckets(values):
    assert values("home_rest away_rest n_matches share_h share_a") == [
        ("0-3", "0-3", 1, 0, 1),
        ("14+", "14+", 1, 0, 0),
        ("14+", "7-13", 1, 1, 0),
        ("7-13", "4-6", 1, 1, 0),
        ("7-13", "7-13", 2, 0.5, 0),
    ]


@parametrize_queries(evaluation.market_baseline)
def test_market_baseline_uses_only_valid_odds(values):
    assert values(
        "season n_matches market_accuracy market_log_loss model_accuracy"
    ) == [
        ("2023/2024", 2, 0.5, approx(math.log(2 * 4) / 2), 0.5),
        ("2024/2025", 2, 0, approx(math.log(4 * 3) / 2), 0.5),
    ]


@parametrize_queries(evaluation.compare_saved_models)
def test_model_with_home_rest_feature_ranks_first(values):
    inverse_likelihood = 3 * (131 / 128) * 2 * (3 + 1 / 128) / 2
    assert values("place model_name n_test accuracy log_loss") == [
        (1, "form_odds", 4, 0.75, approx(math.log(inverse_likelihood) / 4)),
        (2, "odds_only", 4, 0.5, approx(1.5 * math.log(2))),
    ]


@parametrize_queries(evaluation.feature_importance)
def test_ablating_sole_feature_matches_intercept_only_model(values):
    assert values("feature accuracy log_loss n_changed") == [
        ("home_rest_days", 0.5, approx(1.5 * math.log(2)), 1)
    ]


@parametrize_queries(evaluation.metrics_by_league_season)
def test_auc_is_null_for_season_without_away_wins(values):
    first_season, second_season = values(
        "season n_matches accuracy f1_macro roc_auc_ovr_macro"
    )
    assert first_season == ("2023/2024", 2, 0.5, approx(1 / 3), None)
    assert second_season == (
        "2024/2025",
        4,
        0.75,
        approx(0.6),
        approx((1 + 1 + 0.5) / 3),
    )
