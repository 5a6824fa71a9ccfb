"""Tests for pruning the match history that precedes the held-out season."""

from tests.running import override_conf
from tests.tables import (
    THREE_YEAR_MATCHES,
    iso_to_date,
    match,
    season_rows,
    collect_sorted_tuples,
)
from touchline.operators.cleaning import clean_matches
from touchline.operators.form import latest_appearances, prune_for_days, to_team_rows


def test_pruning_keeps_last_five_matches_per_team_without_map_side_sort(spark, capsys):
    same_day_rows = [
        match("20/12/24", f"Club {n % 4}", "Ash", n, 0, "H") for n in range(9)
    ]
    same_day_rows += [match("20/12/24", "Ash", "Yew", 1, 1, "D")]
    team_rows_df = to_team_rows(
        clean_matches(
            season_rows(spark, same_day_rows + THREE_YEAR_MATCHES).coalesce(1)
        )
    )
    pruned_df = prune_for_days(
        team_rows_df, [(iso_to_date("2025-01-01") - iso_to_date("1970-01-01")).days]
    )
    pruned_df.explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]

    expected = collect_sorted_tuples(
        latest_appearances(team_rows_df, ["team"]), "row_id", "is_home"
    )
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert collect_sorted_tuples(pruned_df, "row_id", "is_home") == expected
