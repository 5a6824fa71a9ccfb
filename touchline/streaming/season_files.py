"""Ingest season files incrementally as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.cleaning import clean_matches
from touchline.schema import GOAL_COLUMNS, ODDS_COLUMNS
from touchline.sources.season_files import MAX_WHOLE_FILE_BYTES, SeasonFiles
from touchline.streaming.feeds import append_to_table

_OUTPUT_COLUMNS = (
    "file_name",
    "match_date",
    "season",
    "home_team",
    "away_team",
    *GOAL_COLUMNS,
    "ftr",
    *ODDS_COLUMNS,
)


def start_season_file_load(
    texts: DataFrame,
    table_path: str,
    interval: str | None = None,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> list[StreamingQuery]:
    """Append each new file's cleaned matches to a Parquet table, exactly once.

    Files missing required columns do not fail the stream; a second query records them in
    ``<table_path>.refused``. Both queries are stateless. Files are parsed without a shuffle,
    except those above ``max_whole_bytes``, whose lines are repartitioned first.
    """
    files = SeasonFiles.from_texts(texts, max_whole_bytes)
    matches = clean_matches(files.rows()).select(*_OUTPUT_COLUMNS)
    return [
        append_to_table(matches, table_path, interval),
        append_to_table(files.refused(), f"{table_path.rstrip('/')}.refused", interval),
    ]
