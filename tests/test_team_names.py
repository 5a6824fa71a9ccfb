"""Tests for resolving team names to a canonical club name."""

import pytest

from tests.tables import match, season_rows, collect_sorted_tuples
from touchline.plans.quality import link_renamed_teams
from touchline.sources.scratch import materialize

# Fictional teams with deliberate misspellings: (name, league, seasons played, matches per season).
TEAM_HISTORIES = [
    ("Marlowe Town", "NORTH1", [2020, 2021], 8),
    ("New Marlowe", "NORTH2", [2023, 2024], 8),
    ("NEW  MARLÖWE", "NORTH2", [2024], 1),
    ("Marllowe Town", "NORTH1", [2020], 1),
    ("Marlowe Rovers", "SOUTH1", [2018], 8),
    ("Kingsbridge United", "NORTH1", [2020, 2021], 8),
    ("Kingsbridge City", "NORTH2", [2021, 2022], 8),
    ("Kingsbrigde City", "NORTH2", [2022], 2),
    ("Ashcombe Town", "NORTH1", [2022], 8),
    ("Ashcomb Town", "NORTH1", [2022], 7),
    ("Academy 21", "NORTH1", [2022], 8),
    ("Academy 23", "NORTH1", [2022], 1),
    ("Thornbury Celtic", "EAST1", [2018, 2019], 8),
    ("Thornbury Wasps", "EAST2", [2023, 2024], 8),
    ("Oldfield Works", "WEST1", [2018, 2019], 8),
    ("Riverside Athletic", "WEST1", [2020, 2021], 8),
    ("", None, [2022], 5),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        match(f"{i + 1}/9/{year}", name, "Guest XI", 1, 0, "H", league=league)
        for name, league, years, matches_per_season in TEAM_HISTORIES
        for year in years
        for i in range(matches_per_season)
    ]
    outlier_date_row = match("01/01/70", "New Marlowe", "Guest XI", 0, 0, "D")
    folder = tmp_path_factory.mktemp("careers")
    season_rows(spark, [*rows, outlier_date_row]).write.parquet(
        f"{folder}/season_rows.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def links(spark, folder):
    return materialize(link_renamed_teams(spark, folder))


def test_links_only_variants_misspellings_and_renames(links):
    assert collect_sorted_tuples(
        links.filter("team != club"), "team", "club", "link"
    ) == [
        ("Kingsbrigde City", "Kingsbridge City", "misspelling"),
        ("Marllowe Town", "New Marlowe", "renamed"),
        ("Marlowe Town", "New Marlowe", "renamed"),
        ("NEW  MARLÖWE", "New Marlowe", "variant"),
        ("Thornbury Celtic", "Thornbury Wasps", "renamed"),
    ]


def test_rename_detection_matches_on_main_token_only(links):
    club_by_team = dict(collect_sorted_tuples(links, "team", "club"))
    assert club_by_team["Thornbury Celtic"] == club_by_team["Thornbury Wasps"]
    assert club_by_team["Oldfield Works"] != club_by_team["Riverside Athletic"]


def test_every_name_is_listed_once(links):
    assert collect_sorted_tuples(links, "team") == sorted(
        [("Guest XI",), *(history[:1] for history in TEAM_HISTORIES)]
    )
