"""Tests for simulating only the seasons that are in progress."""

from tests.measuring import capture_stage_metrics
from tests.tables import iso_to_date, match, season_rows, collect_sorted_tuples
from touchline.operators import forecasts
from touchline.operators.cleaning import clean_matches
from touchline.operators.standings import league_standings
from touchline.sources.tables import create_small_dataframe


def test_standings_exclude_match_whose_latest_duplicate_is_in_another_season(spark):
    rows = [
        match("1/9/24", "Ash", "Elm", 1, 0, "H"),
        match("8/9/24", "Ash", "Elm", 0, 0, "D"),
        match("1/9/24", "Ash", "Elm", 2, 0, "H", file="N1_1516.csv"),
        match("1/9/23", "Ash", "Elm", 3, 0, "H"),
    ]
    standings_df = league_standings(
        clean_matches(season_rows(spark, rows)), ["2024/2025"]
    )
    assert collect_sorted_tuples(standings_df, "team", "played", "points") == [
        ("Ash", 1, 1),
        ("Elm", 1, 1),
    ]


def test_small_league_single_task_simulation_matches_distributed_result(
    spark, monkeypatch
):
    n_teams = 12
    standings_df = create_small_dataframe(
        spark,
        [("N1", "now", f"T{n}", n % 3, n, 0) for n in range(n_teams)],
        "league string, season string, team string, points bigint, gf bigint, ga bigint",
    )
    prediction = iso_to_date("2025-05-01"), "H", 0.3, 0.2, 0.5
    fixtures_df = create_small_dataframe(
        spark,
        [
            (n, "N1", "now", f"T{n - 1}", f"T{n}", *prediction)
            for n in range(1, n_teams)
        ],
        """row_id bigint, league string, season string, home_team string, away_team string,
           match_date date, pred_ftr string,
           pred_proba_a double, pred_proba_d double, pred_proba_h double""",
    )
    with capture_stage_metrics(spark) as stage_metrics:
        single_task_rows = collect_sorted_tuples(
            forecasts.simulate_final_standings(standings_df, fixtures_df)
        )
    assert stage_metrics.rows_shuffled < 2 * n_teams**2
    monkeypatch.setattr(forecasts, "_MAX_PAIRINGS_FOR_ONE_TASK", 1)
    assert (
        collect_sorted_tuples(
            forecasts.simulate_final_standings(standings_df, fixtures_df)
        )
        == single_task_rows
    )
