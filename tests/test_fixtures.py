"""Tests for match fixture selection."""

import pytest

from tests.running import override_conf
from tests.tables import (
    HEADER,
    read_csv_lines,
    match,
    season_rows,
    collect_sorted_tuples,
    write_files,
)
from touchline.jobs.fixtures import fixtures_from_files, fixtures_from_rows
from touchline.operators.fixtures import Selection, build_fixtures
from touchline.sources.scratch import write_scratch_table


@pytest.fixture
def season(spark):
    """Return 22 matches, one per day, in descending date order."""
    return season_rows(
        spark, [match(f"{22 - n}/8/24", "Ash", "Elm", ftr="H") for n in range(22)]
    )


def days(raw_df, **selection) -> list[int]:
    return [
        int(date[-2:])
        for date, *_ in collect_sorted_tuples(
            build_fixtures(raw_df, Selection(**selection))
        )
    ]


def test_rounds_are_consecutive_matches_in_date_order(season):
    assert days(season, round_no=1) == list(range(1, 10))
    assert days(season, round_no=3) == [19, 20, 21, 22]
    assert days(season, round_no=4) == []
    assert days(season, round_no=4, per_round=2) == [7, 8]


def test_selects_round_beyond_window_group_limit_threshold(spark, season):
    with override_conf(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        assert days(season, round_no=3) == [19, 20, 21, 22]


def test_date_range_is_inclusive(season):
    assert days(season, date_from="2024-08-03", date_to="2024-08-05") == [3, 4, 5]
    assert days(season, date_from="2024-08-05", date_to="2024-08-03") == []


def test_unplayed_only_returns_no_rows_without_result_column(season):
    assert days(season.drop("ftr"), unplayed_only=True) == []


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"date_to": "2024-08-01"},
        {"round_no": 1, "unplayed_only": True},
        {"round_no": 0},
        {"date_from": "2024-08-01"},
        {"date_from": "01/08/2024", "date_to": "2024-08-02"},
        {"date_from": "2024-02-01", "date_to": "2024-02-30"},
    ],
)
def test_rejects_invalid_selections(arguments):
    with pytest.raises(ValueError):
        Selection(**arguments)


def test_empty_selection_raises_and_preserves_previous_output(spark, tmp_path):
    lines = "1/8/24,Ash,Elm,1,0,H,2,3,4\n8/8/24,Elm,Ash,,, ,1.5,NaN,6\n"
    input_path = (
        write_files(tmp_path / "raw", {"N1_2425.csv": HEADER + lines}) + "/N1_2425.csv"
    )
    output_path = str(tmp_path / "fixtures.csv")
    fixtures_from_files(spark, input_path, output_path, Selection(unplayed_only=True))
    with pytest.raises(ValueError, match="no matches"):
        fixtures_from_files(spark, input_path, output_path, Selection(round_no=2))
    assert read_csv_lines(output_path) == [
        "file_name,match_date,home_team,away_team,avgh,avgd,avga",
        "N1_2425.csv,2024-08-08,Elm,Ash,1.5,,6.0",
    ]


def test_rejects_input_missing_date_or_team_column(spark, season, tmp_path):
    output_path = str(tmp_path / "fixtures.csv")
    first_round = Selection(round_no=1)
    input_dir = write_files(tmp_path / "raw", {"N1.csv": "Day,HomeTeam\n"})
    with pytest.raises(ValueError, match="N1.csv lacks Date,AwayTeam"):
        fixtures_from_files(spark, input_dir, output_path, first_round)
    rows_path = write_scratch_table(season.drop("match_date", "away_team"))
    with pytest.raises(ValueError, match="match_date, away_team"):
        fixtures_from_rows(spark, rows_path, output_path, first_round)
    with pytest.raises(FileNotFoundError):
        fixtures_from_rows(spark, str(tmp_path / "nowhere"), output_path, first_round)
