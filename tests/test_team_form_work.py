"""Tests that team form updates incrementally without repeatedly scanning stored results."""

import pytest

from tests.comparing import assert_same_rows
from tests.measuring import capture_stage_metrics
from tests.tables import (
    THREE_YEAR_MATCHES,
    match,
    season_rows,
    collect_sorted_tuples,
    update,
    create_updates_df,
)
from touchline.operators.cleaning import clean_matches
from touchline.operators.form import current_form, to_team_rows
from touchline.sources.scratch import materialize
from touchline.streaming.feeds import read_update_stream
from touchline.streaming.team_form import read_team_form, start_team_form


@pytest.fixture
def form_after(spark, tmp_path):
    """Append a batch of updates, run the stream from its checkpoint, and return the team form."""

    def run(raw_df, batch: list[tuple]):
        landing_path = f"{tmp_path}/landing"
        store_path = f"{tmp_path}/store"
        create_updates_df(spark, batch).write.parquet(landing_path, mode="append")
        start_team_form(
            raw_df, read_update_stream(spark, landing_path), store_path
        ).awaitTermination()
        return read_team_form(spark, store_path)

    return run


def test_batch_scans_stored_results_once(spark, form_after):
    rows = [
        match("1/8/24", f"Home {n % 100}", f"Away {n // 100}", 1, 0, "H")
        for n in range(9900)
    ]
    raw_df = materialize(season_rows(spark, rows))
    first_update, second_update = (
        update(n, "2024-09-01", match("1/8/24", "Home 7", f"Away {n}", 0, 1, "A"))
        for n in (97, 98)
    )
    with capture_stage_metrics(spark) as initial_metrics:
        form_after(raw_df, [first_update])
    with capture_stage_metrics(spark) as incremental_metrics:
        form_df = form_after(raw_df, [second_update])
    assert collect_sorted_tuples(
        form_df.filter("team = 'Home 7'"), "n_matches", "form_letters"
    ) == [(99, "WWWLL")]
    assert incremental_metrics.rows_read < 1.5 * len(rows)
    assert initial_metrics.rows_read < 5.5 * len(rows)


def test_form_matches_full_rebuild_with_duplicates_nulls_and_emptied_partition(
    spark, form_after
):
    duplicate_row = match("20/12/24", "Ash", "Elm", 0, 3, "A")
    edge_case_rows = [
        match(None, "Ash", "Elm", 1, 0, "H"),
        match("2/11/24", None, "Elm", 1, 0, "H"),
        match("3/11/24", "Ash", "Ash", 2, 1, "H"),
        *[match("4/11/24", "", "Elm", None, None, "?")] * 2,
    ]
    december_rows = [row for row in THREE_YEAR_MATCHES if row[2].endswith("/12/24")]
    removed_row = THREE_YEAR_MATCHES[-1]
    inserted_row = match("7/1/23", "New", "Elm", None, 4, "A")
    batch = [
        *(
            update(n, "2025-01-01", row, True)
            for n, row in enumerate([*december_rows, duplicate_row])
        ),
        update(7, "2025-01-01", match("9/5/22", "Yew", "Fir")),
        *[update(8, "2025-01-01", inserted_row)] * 2,
        update(9, "2025-01-01", match("2/11/24", None, "Elm", 0, 9, "A")),
    ]
    form_df = form_after(
        season_rows(
            spark, [*THREE_YEAR_MATCHES, *edge_case_rows, *[duplicate_row] * 6]
        ),
        batch,
    )
    current_rows = [
        row for row in THREE_YEAR_MATCHES if row not in [*december_rows, removed_row]
    ] + [*edge_case_rows, inserted_row]
    assert_same_rows(
        form_df,
        current_form(to_team_rows(clean_matches(season_rows(spark, current_rows)))),
    )
