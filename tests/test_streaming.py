"""Tests for the streaming jobs, restarting each job before every input batch."""

import math
import os
from itertools import count

import pytest
from pytest import approx

from tests.running import override_conf
from tests.tables import (
    HEADER,
    ODDS_MODEL,
    THREE_YEAR_MATCHES,
    iso_to_date,
    match,
    season_rows,
    collect_sorted_tuples,
    update,
    create_updates_df,
    write_files,
)
from touchline.models.outcome_model import save_model
from touchline.streaming.feeds import read_season_file_stream, read_update_stream
from touchline.streaming.model_monitor import read_model_monitor, start_model_monitor
from touchline.streaming.predictions import start_predictions
from touchline.streaming.season_files import start_season_file_load
from touchline.streaming.team_form import read_team_form, start_team_form

HOME_FAVOURITE_UPDATE = update(
    1, "2024-08-09 23:59", match("10/8/24", "Ash", "Elm", odds=(1.5, 4.0, 6.0))
)
MATCH_DAY_ODDS_UPDATE = update(
    2, "2024-08-10", match("10/8/24", "Ash", "Elm", odds=(5.0, 4.0, 1.6))
)
RESULT_UPDATE = update(
    3, "2024-08-10 18:00", match("2024-08-10", "Ash", "Elm", 1, 0, "H")
)
WITHDRAWAL_UPDATE = update(
    4, "2024-08-11", match("10/08/2024", "Ash", "Elm"), withdrawn=True
)
INVALID_DATE_UPDATE = update(5, "2024-08-11", match("TBD", "Ash", "Elm"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def model_path(spark, tmp_path) -> str:
    save_model(spark, ODDS_MODEL, str(tmp_path / "model"))
    return str(tmp_path / "model")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append updates to the landing folder, then run a job from its checkpoint to process them."""

    def run(start_query, *rows) -> None:
        landing_path = str(tmp_path / "landing")
        create_updates_df(spark, list(rows)).write.parquet(landing_path, mode="append")
        start_query(read_update_stream(spark, landing_path)).awaitTermination()

    return run


def test_season_files_are_loaded_once_regardless_of_age(spark, tmp_path, output):
    def ingest_files(file_contents: dict[str, str], age_seconds: int) -> None:
        folder = write_files(tmp_path / "raw", file_contents)
        for name in file_contents:
            os.utime(f"{folder}/{name}", (0, 1_700_000_000 - age_seconds))
        for query in start_season_file_load(
            read_season_file_stream(spark, folder), output
        ):
            query.awaitTermination()

    ingest_files(
        {
            "N1 2425.csv": HEADER + "1/8/24,Ash,Elm,1,0,H\n" * 2,
            "bad.csv": "Date,HomeTeam\n",
        },
        0,
    )
    ingest_files(
        {"N1_1516.csv": HEADER + "1/8/15,Elm,Ash,0,0,D\n", "old/x.csv": HEADER}, 10**8
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output), "file_name", "season", "ftr"
    ) == [
        ("N1 2425.csv", "2024/2025", "H"),
        ("N1 2425.csv", "2024/2025", "H"),
        ("N1_1516.csv", "2015/2016", "D"),
    ]
    rejected_df = spark.read.parquet(f"{output}.refused")
    assert collect_sorted_tuples(rejected_df) == [("bad.csv", "AwayTeam,FTHG,FTAG,FTR")]


def test_large_season_file_is_parsed_by_multiple_tasks(spark, tmp_path, output):
    lines = [f"1/8/24,Ash,Elm {i},1,0,H\n" for i in range(500)]
    file_contents = {
        "big_2425.csv": HEADER + "".join(lines),
        "small_2425.csv": HEADER + "".join(lines[:9]),
    }
    stream_df = read_season_file_stream(
        spark, write_files(tmp_path / "raw", file_contents)
    )
    with override_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for query in start_season_file_load(stream_df, output, max_whole_bytes=1000):
            query.awaitTermination()

    loaded_df = spark.read.parquet(output).select(
        "file_name", "away_team", "_metadata.file_path"
    )
    row_counts = {"big_2425.csv": 500, "small_2425.csv": 9}
    expected = [
        (name, f"Elm {i}") for name, n_rows in row_counts.items() for i in range(n_rows)
    ]
    assert sorted(collect_sorted_tuples(loaded_df, "file_name", "away_team")) == sorted(
        expected
    )
    n_part_files = dict(
        loaded_df.drop("away_team").distinct().groupBy("file_name").count().collect()
    )
    assert n_part_files["big_2425.csv"] > n_part_files["small_2425.csv"] == 1


def test_each_odds_update_is_scored_once(spark, deliver, model_path, output):
    def start_query(stream_df):
        return start_predictions(stream_df, model_path, output)

    deliver(
        start_query,
        MATCH_DAY_ODDS_UPDATE,
        RESULT_UPDATE,
        WITHDRAWAL_UPDATE,
        INVALID_DATE_UPDATE,
    )
    deliver(
        start_query, HOME_FAVOURITE_UPDATE, HOME_FAVOURITE_UPDATE, MATCH_DAY_ODDS_UPDATE
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output), "update_id", "match_date", "pred_ftr"
    ) == [
        (1, "2024-08-10", "H"),
        (2, "2024-08-10", "A"),
    ]


def test_monitor_pairs_results_with_latest_odds_before_match_day(
    spark, deliver, model_path, output
):
    def start_query(stream_df):
        return start_model_monitor(stream_df, model_path, output)

    week_start = iso_to_date("2024-08-05")
    deliver(start_query, RESULT_UPDATE, MATCH_DAY_ODDS_UPDATE)
    assert collect_sorted_tuples(read_model_monitor(spark, output)) == [
        (week_start, 1, 0, None, None)
    ]
    deliver(start_query, HOME_FAVOURITE_UPDATE)
    expected_loss = approx(-math.log(0.910202), abs=1e-6)
    assert collect_sorted_tuples(read_model_monitor(spark, output)) == [
        (week_start, 1, 1, 1, expected_loss)
    ]
    deliver(start_query, WITHDRAWAL_UPDATE)
    assert read_model_monitor(spark, output).isEmpty()


def test_withdrawal_restores_older_matches_to_form_window(spark, deliver, output):
    history_rows = [
        match(f"{n + 1}/8/24", "Ash", "Fir", 0, 0, code)
        for n, code in enumerate("ADDDD")
    ]

    def start_query(stream_df):
        return start_team_form(season_rows(spark, history_rows), stream_df, output)

    def read_form_by_team() -> dict[str, str]:
        return dict(
            collect_sorted_tuples(read_team_form(spark, output), "team", "form_letters")
        )

    deliver(start_query, RESULT_UPDATE)
    assert read_form_by_team() == {"Ash": "DDDDW", "Elm": "L", "Fir": "WDDDD"}
    deliver(start_query, WITHDRAWAL_UPDATE, RESULT_UPDATE)
    assert read_form_by_team() == {"Ash": "LDDDD", "Fir": "WDDDD"}


def test_new_result_reads_only_month_partitions_in_affected_form_windows(
    spark, deliver, output, partitions_read
):
    result_update = update(1, "2024-12-21", match("20/12/24", "Ash", "Yew", 0, 1, "A"))
    deliver(
        lambda stream_df: start_team_form(
            season_rows(spark, THREE_YEAR_MATCHES), stream_df, output
        ),
        result_update,
    )
    assert partitions_read("loaded") == {12 * 2022 + 5, 12 * 2024 + 11, 12 * 2024 + 12}
    assert collect_sorted_tuples(
        read_team_form(spark, output), "team", "n_matches", "form_letters"
    ) == [
        ("Ash", 73, "WWWWL"),
        ("Elm", 72, "LLLLL"),
        ("Fir", 1, "D"),
        ("Yew", 2, "DW"),
    ]


def test_monitor_reads_only_week_partitions_in_batch(
    spark, deliver, model_path, output, request
):
    def start_query(stream_df):
        return start_model_monitor(stream_df, model_path, output)

    deliver(
        start_query,
        RESULT_UPDATE,
        update(9, "2024-09-02", match("1/9/24", "Elm", "Ash", 0, 0, "D")),
    )
    partitions_read = request.getfixturevalue("partitions_read")
    deliver(start_query, HOME_FAVOURITE_UPDATE)
    assert partitions_read("matches") == {
        (iso_to_date("2024-08-05") - iso_to_date("1970-01-01")).days
    }
    assert collect_sorted_tuples(
        read_model_monitor(spark, output), "week_start", "n_scored"
    ) == [
        (iso_to_date("2024-08-05"), 1),
        (iso_to_date("2024-08-26"), 0),
    ]
