"""Validate raw data at ingestion and record every rejected file and row."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import rejected_rows
from touchline.operators.layout import get_existing_columns
from touchline.schema import MATCH_KEY
from touchline.sources.season_files import SeasonFiles, check_files
from touchline.sources.tables import read_table, write_csv, write_parquet

log = logging.getLogger(__name__)

_MAX_FILES_IN_MESSAGE = 50


def open_validated_season_files(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    output_path: str,
    strict: bool,
) -> SeasonFiles:
    """Open season files and report those missing required columns.

    All rejected files are listed in ``<output_path>.refused``, and a truncated list is logged.
    Rejections raise ``ValueError`` if ``strict`` is set or no valid file remains.
    """
    files = SeasonFiles.open(spark, path)
    report_path = f"{output_path.rstrip('/')}.refused"
    rejected_df = files.refused(required_columns)
    write_csv(rejected_df, report_path)
    rejected_sample = rejected_df.orderBy("file_name").take(_MAX_FILES_IN_MESSAGE)
    if rejected_sample:
        details = "; ".join(
            f"{name} lacks {columns}" for name, columns in rejected_sample
        )
        message = f"season files without required columns, all listed in {report_path}: {details}"
        if strict or files.check(required_columns).filter("status = 'ok'").isEmpty():
            raise ValueError(message)
        log.warning("Leaving out %s", message)
    return files


def check_season_files(spark: SparkSession, files_path: str, output_path: str) -> None:
    """Write a CSV report of each season file's validation status and missing columns."""
    write_csv(check_files(spark, files_path), output_path, order_by=["file_name"])


def quarantine_rejected_rows(
    spark: SparkSession, rows_path: str, output_path: str
) -> DataFrame:
    """Write the season rows rejected by cleaning, with reasons, and return the stored table."""
    rejected_df = rejected_rows(read_table(spark, rows_path, "season rows"))
    columns = [
        *get_existing_columns(rejected_df, ["row_id", "file_name"]),
        "reason",
        *MATCH_KEY,
        "ftr",
    ]
    return write_parquet(rejected_df.select(*columns), output_path)
