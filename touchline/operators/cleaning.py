"""Clean raw season rows into matches with parsed dates, and report the rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from touchline.functions.columns import prevent_filter_pushdown
from touchline.functions.dates import parse_date, resolve_season
from touchline.functions.numbers import finite_or_null
from touchline.functions.results import is_unplayed
from touchline.operators.layout import (
    ensure_columns,
    normalize_column_names,
    require_columns,
)
from touchline.schema import GOAL_COLUMNS, MATCH_KEY, ODDS_COLUMNS


def parse_match_date(df: DataFrame) -> Column:
    """Return ``match_date`` as a date, whether it is stored as a string or already typed."""
    if dict(df.dtypes)["match_date"] == "string":
        return parse_date("match_date")
    return col("match_date").cast("date")


def listed_matches(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a valid date and both teams, whether or not the match was played.

    The date is parsed, and missing, NaN or infinite odds become null. Names, codes and duplicate
    rows are left unchanged.
    """
    raw_df = require_columns(
        normalize_column_names(raw_df), MATCH_KEY, "the season rows"
    )
    return (
        ensure_columns(raw_df, ODDS_COLUMNS)
        .withColumn("match_date", prevent_filter_pushdown(parse_match_date(raw_df)))
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in MATCH_KEY))
        .withColumns({name: finite_or_null(name) for name in ODDS_COLUMNS})
    )


def clean_matches(raw_df: DataFrame) -> DataFrame:
    """Return the listed matches that have a result code, with ``season`` added.

    Matches with missing goals or unknown codes are kept, as they still affect a team's rest days.
    """
    raw_df = require_columns(
        normalize_column_names(raw_df),
        [*MATCH_KEY, *GOAL_COLUMNS, "ftr"],
        "the season rows",
    )
    played_df = ensure_columns(raw_df, ["file_name"], "string").filter(
        col("ftr").isNotNull()
    )
    return listed_matches(played_df).withColumn(
        "season", resolve_season("file_name", "match_date")
    )


def unplayed_matches(raw_df: DataFrame) -> DataFrame:
    """Return the listed matches that have no result, with ``season`` added."""
    unplayed_df = listed_matches(raw_df).filter(is_unplayed())
    return unplayed_df.withColumn("season", resolve_season("file_name", "match_date"))


def rejection_reason(parsed_date: Column) -> Column:
    """Return the reason that cleaning rejects a raw row, or null if the row is valid."""
    return (
        when(col("match_date").isNull(), "no_date")
        .when(parsed_date.isNull(), "bad_date")
        .when(col("home_team").isNull() | col("away_team").isNull(), "no_team")
        .when(col("ftr").isNull(), "no_result")
    )


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_matches`` drops, values unchanged, with ``reason`` added."""
    raw_df = require_columns(
        normalize_column_names(raw_df), [*MATCH_KEY, "ftr"], "the season rows"
    )
    reason = prevent_filter_pushdown(rejection_reason(parse_match_date(raw_df)))
    return raw_df.withColumn("reason", reason).filter(col("reason").isNotNull())
