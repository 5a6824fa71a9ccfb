"""League tables.

Teams are ranked by points, then goal difference, then goals scored; teams tied on all three share
a rank. Results come from the result code alone, and null goals count as 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from touchline.functions.results import DRAW, LOSS, WIN, is_labelled
from touchline.operators.cleaning import unplayed_matches
from touchline.operators.form import by_venue, to_sides, to_team_rows
from touchline.operators.ordered import top_n_per_group, with_rank
from touchline.operators.skew import salted_join
from touchline.schema import (
    GOAL_COLUMNS,
    MATCH_KEY,
    PROBABILITY_COLUMNS,
    PROBABILITY_BY_CLASS,
    ROW_ID,
)
from touchline.sources.scratch import materialize

COMPETITION = ("league", "season")


def counted_matches(matches: DataFrame) -> DataFrame:
    """Return league matches with a result, deduplicated by keeping the highest ``row_id``."""
    eligible = matches.filter(col("league").isNotNull() & is_labelled())
    results = eligible.select(*ROW_ID, *COMPETITION, *MATCH_KEY, *GOAL_COLUMNS, "ftr")
    return top_n_per_group(results, MATCH_KEY, [desc("row_id")])


def league_standings(
    matches: DataFrame, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Compute the standings of every league, for all seasons or only the given ones."""
    season_filter = lit(True)
    if seasons is not None:
        # Pre-filter by date: a match's latest duplicate has the same date but may differ in season.
        season_filter = col("season").isin(list(seasons))
        day = unix_date("match_date")
        days = matches.filter(season_filter).agg(collect_set(day)).first()[0]
        matches = matches.filter(day.isin(days))
    points = col("points")
    totals = materialize(
        to_team_rows(counted_matches(matches).filter(season_filter))
        .groupBy(*COMPETITION, "team")
        .agg(
            count("*").alias("played"),
            count_if(points == WIN).alias("won"),
            count_if(points == DRAW).alias("drawn"),
            count_if(points == LOSS).alias("lost"),
            zeroifnull(F.sum("gf")).alias("gf"),
            zeroifnull(F.sum("ga")).alias("ga"),
            F.sum(points).alias("points"),
        )
    )
    rank_order = [-points, col("ga") - col("gf"), -col("gf")]
    ranked = with_rank(totals, COMPETITION, rank_order, [*COMPETITION, "team"], "place")
    return ranked.withColumn("place", col("place").cast("int"))


def remaining_fixtures(raw_df: DataFrame, as_of: str) -> DataFrame:
    """Return the unplayed matches dated after ``as_of``. Earlier ones are treated as abandoned."""
    return unplayed_matches(raw_df).filter(col("match_date") > to_date(lit(as_of)))


def projected_standings(matches: DataFrame, predictions: DataFrame) -> DataFrame:
    """Project the final standings from current points plus the expected points of predictions.

    ``predictions`` are the scored ``remaining_fixtures``, and only seasons that have one are
    included. Fixtures are deduplicated, and an actual result takes precedence over a prediction.
    """
    columns = [*ROW_ID, *COMPETITION, *MATCH_KEY]
    one_hot_result = (
        (col("ftr") == code).cast("double").alias(name)
        for code, name in PROBABILITY_BY_CLASS.items()
    )
    played = matches.filter(is_labelled()).select(
        *columns, *one_hot_result, lit(False).alias("is_open")
    )
    combined = played.union(
        predictions.select(*columns, *PROBABILITY_COLUMNS, lit(True))
    )
    deduplicated = top_n_per_group(
        combined.dropna(subset="league"), MATCH_KEY, ["is_open", desc("row_id")]
    )

    is_unplayed = col("is_open")
    expected_points = WIN * by_venue("pred_proba_h", "pred_proba_a") + DRAW * col(
        "pred_proba_d"
    )
    totals = materialize(
        to_sides(deduplicated)
        .groupBy(*COMPETITION, "team")
        .agg(
            count_if(~is_unplayed).alias("played"),
            count_if(is_unplayed).alias("remaining"),
            F.sum(when(is_unplayed, 0).otherwise(expected_points))
            .cast("bigint")
            .alias("points"),
            # Round so that floating-point summation order cannot break ties between teams.
            F.round(F.sum(expected_points), 6).alias("expected_points"),
        )
    )
    team_key = [*COMPETITION, "team"]
    active_competitions = (
        totals.filter(col("remaining") > 0).select(*COMPETITION).distinct()
    )
    active_totals = salted_join(
        totals, active_competitions, COMPETITION, team_key, "left_semi"
    )
    ranked = with_rank(
        active_totals,
        COMPETITION,
        [-col("expected_points")],
        team_key,
        "expected_place",
    )
    return ranked.withColumn("expected_place", col("expected_place").cast("int"))
