"""Data quality reports on raw data issues that would otherwise reach the model undetected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    size,
    xxhash64,
)

from touchline.functions.columns import prevent_filter_pushdown
from touchline.functions.numbers import finite_or_null
from touchline.functions.results import is_labelled, result_from_goals
from touchline.operators.cleaning import parse_match_date, rejection_reason
from touchline.operators.fixtures import MATCHES_PER_ROUND
from touchline.operators.ordered import with_rank
from touchline.schema import GOAL_COLUMNS, MATCH_KEY, ODDS_COLUMNS, ROW_ID


def file_quality(raw_df: DataFrame) -> DataFrame:
    """Report, per file, the rows that cleaning drops and the quality issues in those it keeps."""
    day = col("day")
    is_valid = rejection_reason(day).isNull()
    home_odds, draw_odds, away_odds = map(finite_or_null, ODDS_COLUMNS)
    issue_conditions = {
        "n_unknown_code": ~is_labelled(),
        "n_no_goals": col("fthg").isNull() | col("ftag").isNull(),
        "n_contradictory": is_labelled()
        & (result_from_goals(*GOAL_COLUMNS) != col("ftr")),
        "n_no_odds": home_odds.isNull() | draw_odds.isNull() | away_odds.isNull(),
        "n_bad_odds": least(home_odds, draw_odds, away_odds) <= 1,
    }
    return (
        raw_df.withColumn("day", prevent_filter_pushdown(parse_match_date(raw_df)))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(day.isNull()).alias("n_bad_date"),
            count_if(is_valid).alias("n_kept"),
            *(
                count_if(is_valid & condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def duplicate_matches(matches: DataFrame) -> DataFrame:
    """Find matches that occur more than once, flagging duplicates with conflicting scores."""
    # Hashing the score to a number keeps this a hash aggregation and avoids a sort.
    score_hash = xxhash64(
        *(isnull(name) for name in GOAL_COLUMNS), *GOAL_COLUMNS, "ftr"
    )
    return (
        matches.groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min(score_hash) != F.max(score_hash)).alias("is_conflicting"),
        )
        .filter(col("n_rows") > 1)
    )


def round_integrity(
    matches: DataFrame, matches_per_round: int = MATCHES_PER_ROUND
) -> DataFrame:
    """Infer each file's rounds by position and check that every team plays exactly once in each."""
    numbered = with_rank(
        matches, ["file_name"], [*MATCH_KEY, *ROW_ID], ROW_ID, "position"
    )
    round_no = ceil(col("position") / matches_per_round).cast("int").alias("round_no")
    teams = array_union(collect_set("home_team"), collect_set("away_team"))
    return (
        numbered.groupBy("file_name", round_no)
        .agg(
            count("*").cast("int").alias("n_matches"),
            size(teams).alias("n_teams"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
        .withColumn("is_sound", col("n_teams") == 2 * matches_per_round)
    )
