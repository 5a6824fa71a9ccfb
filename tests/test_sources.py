"""Tests for season files on disk, CSV tables, scratch space and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.running import override_conf
from tests.tables import HEADER, collect_sorted_tuples, write_files
from touchline.schema import LINE_ID
from touchline.sources.files import Location
from touchline.sources.scratch import create_scratch_dir
from touchline.sources.season_files import SeasonFiles, check_files
from touchline.sources.tables import read_table, create_small_dataframe, write_csv


@pytest.fixture
def small_blocks(spark):
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        yield


@pytest.mark.parametrize("max_whole_bytes", [100, 10**9])
@pytest.mark.usefixtures("small_blocks")
def test_directory_and_archive_return_same_rows(
    spark, awkward_dir, tmp_path, max_whole_bytes
):
    archive_path = f"{awkward_dir}/season_files.parquet"
    csv_texts = {
        row["file_name"]: row["csv_text"]
        for row in pq.read_table(archive_path).to_pylist()
    }
    dir_source = SeasonFiles.open(
        spark, write_files(tmp_path / "raw 1+1 é", csv_texts), max_whole_bytes
    )
    archive_source = SeasonFiles.open(spark, archive_path, max_whole_bytes)

    def collect_in_file_order(files: SeasonFiles) -> list[tuple]:
        return [
            (row[0], *row[len(LINE_ID) :])
            for row in collect_sorted_tuples(files.rows())
        ]

    expected = collect_in_file_order(SeasonFiles.open(spark, archive_path))
    assert (
        collect_in_file_order(dir_source)
        == collect_in_file_order(archive_source)
        == expected
    )
    assert_same_rows(dir_source.check(), archive_source.check())


@pytest.mark.parametrize("max_whole_bytes", [10, 10**9])
def test_strips_trailing_carriage_return_from_last_line(
    spark, tmp_path, max_whole_bytes
):
    input_dir = write_files(tmp_path, {"a.csv": HEADER + "1/8/24,Ash,Elm,1,0,H\r"})
    assert collect_sorted_tuples(
        SeasonFiles.open(spark, input_dir, max_whole_bytes).rows(), "ftr"
    ) == [("H",)]


def test_source_is_not_rescanned_after_open(spark, data_dir):
    files = SeasonFiles.open(spark, f"{data_dir}/season_files.parquet")
    assert "season_files" not in str(
        files.check().inputFiles() + files.rows().inputFiles()
    )


def test_zero_byte_files_are_reported_as_empty(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": HEADER, "b 2.csv": ""})
    report_df = check_files(spark, input_dir)
    assert collect_sorted_tuples(report_df, "file_name", "status") == [
        ("a.csv", "ok"),
        ("b 2.csv", "empty"),
    ]


@pytest.mark.parametrize("within", ["", "/part-0.csv"])
@pytest.mark.parametrize(
    ("cell", "team", "is_split"),
    [
        ('"Ash, ""Old"""', 'Ash, "Old"', True),
        ('Ash 5" Club', 'Ash 5" Club', True),
        ('"Ash,"', "Ash,", True),
        ('"Ash\nTown"', "Ash\nTown", False),
        ('"Ash ""Old""\n, Town"', 'Ash "Old"\n, Town', False),
    ],
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, small_blocks, within, cell, team, is_split
):
    lines = "".join(f'{row_id},"Elm",{cell}\n' for row_id in range(1000))
    input_dir = write_files(
        tmp_path, {"part-0.csv": "row_id,away_team,home_team\n" + lines}
    )
    df = read_table(spark, input_dir + within, max_whole_bytes=4096)
    assert sorted(collect_sorted_tuples(df)) == [
        (row_id, "Elm", team) for row_id in range(1000)
    ]
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == is_split


def test_open_raises_when_directory_is_missing_or_has_no_csv_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"notes.txt": HEADER, "old/N1_2324.csv": HEADER})
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        SeasonFiles.open(spark, input_dir)
    with pytest.raises(FileNotFoundError, match="season files not found"):
        SeasonFiles.open(spark, f"{input_dir}/nowhere")


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    names = [None, "", " ", "\t", " Ash ", 'a "b", c', "a\\"]
    names += ["two\nlines", "a\rb", "#1", "NA", "Ωé"]
    rows = [(name, row_id, 0.1 * row_id**9) for row_id, name in enumerate(names)]
    df = create_small_dataframe(
        spark, rows, "home_team string, row_id bigint, avgh double"
    )
    path = str(tmp_path / "table")
    write_csv(df, path)
    assert_same_rows(read_table(spark, path), df)


def test_read_table_resolves_column_aliases(spark, tmp_path):
    write_files(
        tmp_path,
        {"old.csv": "Date_x,HomeTeam_x,FTR,AvgH,Date_y\n2024-08-01,Ash,H,NA,x\n"},
    )
    (row,) = read_table(spark, str(tmp_path / "old.csv")).collect()
    assert (row.match_date, row.home_team, row.ftr, row.avgh) == (
        "2024-08-01",
        "Ash",
        "H",
        None,
    )


def test_write_csv_only_overwrites_previous_output(spark, tmp_path):
    input_dir = write_files(tmp_path, {"N1_2425.csv": HEADER})
    for path in (input_dir, f"{input_dir}/N1_2425.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert (tmp_path / "N1_2425.csv").read_text() == HEADER


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark)
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root in scratch_dir
    assert scratch_dir != create_scratch_dir(spark)


def test_discard_rejects_directory_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
