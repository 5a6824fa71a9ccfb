"""Write fixture lists for model scoring, excluding goals and results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.intake import open_validated_season_files
from touchline.jobs.reports import log_preview
from touchline.operators.fixture_requests import serve_requests
from touchline.operators.fixtures import Selection, build_fixtures
from touchline.operators.layout import require_columns
from touchline.schema import FIXTURE_HEADERS, LINE_ID, MATCH_KEY, ROW_ID
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table, write_csv, write_parquet

log = logging.getLogger(__name__)

_REQUEST_COLUMNS = (
    "request_id",
    "file_name",
    "round_no",
    "date_from",
    "date_to",
    "unplayed_only",
)


def fixtures_from_files(
    spark: SparkSession,
    files_path: str,
    output_path: str,
    selection: Selection,
    strict: bool = False,
) -> DataFrame:
    """Select fixtures from each season CSV file and write them as CSV.

    Files missing a date or team column are skipped and reported; ``strict`` makes that an error.
    """
    files = open_validated_season_files(
        spark, files_path, FIXTURE_HEADERS, output_path, strict
    )
    # The result column is required to identify unplayed matches.
    required_columns = (
        (*FIXTURE_HEADERS, "FTR") if selection.unplayed_only else FIXTURE_HEADERS
    )
    fixtures_df = build_fixtures(
        files.rows(required_columns), selection, LINE_ID, keep=["file_name"]
    )
    return _write_selection(fixtures_df, selection, output_path)


def fixtures_from_rows(
    spark: SparkSession, rows_path: str, output_path: str, selection: Selection
) -> DataFrame:
    """Select fixtures from a table of loaded season rows and write them as CSV."""
    raw_df = read_table(spark, rows_path, "season rows")
    require_columns(raw_df, [*ROW_ID, *MATCH_KEY], "the season rows")
    return _write_selection(
        build_fixtures(raw_df, selection, keep=ROW_ID), selection, output_path
    )


def fixtures_for_requests(
    spark: SparkSession, requests_path: str, rows_path: str, output_path: str
) -> DataFrame:
    """Process a table of fixture requests and write all selected fixtures to one Parquet table.

    Invalid requests and requests that match nothing produce no rows and do not fail the job.
    """
    requests_df = read_table(spark, requests_path, "fixture requests")
    require_columns(requests_df, _REQUEST_COLUMNS, "the fixture requests")
    raw_df = read_table(spark, rows_path, "season rows")
    require_columns(
        raw_df, [*ROW_ID, "file_name", *MATCH_KEY, "ftr"], "the season rows"
    )
    return write_parquet(serve_requests(requests_df, raw_df), output_path)


def _write_selection(
    fixtures_df: DataFrame, selection: Selection, path: str
) -> DataFrame:
    """Write the fixtures, or raise if there are none so that existing output is preserved."""
    fixtures_df = materialize(fixtures_df)
    n_rows = fixtures_df.count()
    if not n_rows:
        raise ValueError(
            f"no matches for {selection}; the season may not list them yet"
        )
    write_csv(fixtures_df, path)
    log.info("Wrote %d fixtures to %s", n_rows, path)
    log_preview(log, "First fixtures", fixtures_df.orderBy(*MATCH_KEY))
    return fixtures_df
