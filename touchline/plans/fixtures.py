"""Queries that select fixtures for scoring."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import fixtures
from touchline.operators.fixture_requests import validate_requests
from touchline.operators.fixtures import Selection
from touchline.plans import inputs
from touchline.sources.scratch import create_scratch_dir


def fixtures_by_round(
    spark: SparkSession, data_dir: str, round_no: int = 16
) -> DataFrame:
    """Select one round of nine matches from each season file."""
    return _load_fixtures_from_files(spark, data_dir, Selection(round_no=round_no))


def fixtures_unplayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select matches that have no result in the season files."""
    return _load_fixtures_from_files(spark, data_dir, Selection(unplayed_only=True))


def fixtures_by_date_window(
    spark: SparkSession,
    data_dir: str,
    date_from: str = "2025-12-20",
    date_to: str = "2026-01-04",
) -> DataFrame:
    """Select played and unplayed matches from all leagues within a date range."""
    rows_path = inputs.get_table_path(data_dir, "season_rows")
    output_path = f"{create_scratch_dir(spark)}/fixtures.csv"
    selection = Selection(date_from=date_from, date_to=date_to)
    return fixtures.fixtures_from_rows(spark, rows_path, output_path, selection)


def fixtures_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select fixtures for each valid request from the season file it references."""
    return fixtures.fixtures_for_requests(
        spark,
        inputs.get_table_path(data_dir, "fixture_requests"),
        inputs.get_table_path(data_dir, "season_rows"),
        f"{create_scratch_dir(spark)}/fixtures",
    )


def check_fixture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and report its fixture count or the check it failed."""
    requests = inputs.load_table(spark, data_dir, "fixture_requests")
    return validate_requests(
        requests, inputs.load_table(spark, data_dir, "season_rows")
    )


def _load_fixtures_from_files(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    files_path = inputs.get_table_path(data_dir, "season_files")
    output_path = f"{create_scratch_dir(spark)}/fixtures.csv"
    return fixtures.fixtures_from_files(spark, files_path, output_path, selection)
