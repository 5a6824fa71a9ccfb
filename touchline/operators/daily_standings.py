"""League standings as of the day before each match, using the rules in ``standings``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from touchline import settings
from touchline.functions.names import factorize_names
from touchline.functions.results import points_for_side
from touchline.operators.form import pair_sides, to_team_rows
from touchline.operators.ordered import with_running_sums
from touchline.operators.skew import Salt, salted_join
from touchline.operators.standings import COMPETITION, counted_matches
from touchline.schema import GOAL_COLUMNS, ROW_ID
from touchline.sources.scratch import materialize

_RECORD = ["points", "goal_difference", "gf"]
_STANDINGS_BEFORE_SCHEMA = """row_id bigint, home_played bigint, home_points bigint, home_place int,
                       away_played bigint, away_points bigint, away_place int"""

# An in-memory replay needs O(matches * teams) memory, so it is limited to realistic league sizes.
_MAX_REPLAY_ROWS = 1000


def standings_before_match(matches: DataFrame) -> DataFrame:
    """Return both teams' matches played, points and rank as of the day before each counted match.

    The rank is null for a team that has not played yet. A league season of typical size is replayed
    in one task after a single shuffle; larger ones are distributed across the cluster.
    """
    counted_df = materialize(counted_matches(matches))
    max_rows = min(
        settings.get_max_task_rows(counted_df.sparkSession, counted_df.count()),
        _MAX_REPLAY_ROWS,
    )
    large_seasons = (
        counted_df.groupBy(*COMPETITION)
        .count()
        .filter(col("count") > max_rows)
        .drop("count")
    )
    if large_seasons.isEmpty():
        return _replay_seasons(counted_df)
    salt = Salt(counted_df, COMPETITION, ROW_ID)
    large_seasons = materialize(large_seasons)
    replayed_df = _replay_seasons(salt.join(counted_df, large_seasons, "left_anti"))
    return replayed_df.union(
        _standings_from_record_counts(
            materialize(salt.join(counted_df, large_seasons, "left_semi"))
        )
    )


def _replay_seasons(counted_df: DataFrame) -> DataFrame:
    points = {
        f"{side}_points": points_for_side("ftr", lit(side == "home"))
        for side in ("home", "away")
    }
    competitions = (
        counted_df.withColumns(points).fillna(0, GOAL_COLUMNS).groupBy(*COMPETITION)
    )
    return competitions.applyInArrow(_replay_season, _STANDINGS_BEFORE_SCHEMA)


def _replay_season(games: pa.Table) -> pa.Table:
    """Compute ``standings_before_match`` for one league season using day-by-team arrays."""

    def concat_sides(home_col: str, away_col: str) -> np.ndarray:
        return np.concatenate([games[home_col].to_numpy(), games[away_col].to_numpy()])

    (team_idx,), num_teams = factorize_names(concat_sides("home_team", "away_team"))
    days, day_idx = np.unique(
        concat_sides("match_date", "match_date"), return_inverse=True
    )
    points = concat_sides("home_points", "away_points")
    goals_for = concat_sides("fthg", "ftag").astype(np.int64)
    goals_against = concat_sides("ftag", "fthg")
    increments = [np.ones_like(points), points, goals_for - goals_against, goals_for]
    totals = np.zeros((len(increments), len(days) + 1, num_teams), np.int64)
    np.add.at(totals, (slice(None), day_idx + 1, team_idx), increments)
    played, *ranking_stats = totals.cumsum(axis=1)

    is_tied, is_ahead = played[day_idx] > 0, False
    for stat in ranking_stats:
        team_stat = stat[day_idx, team_idx, np.newaxis]
        is_ahead |= is_tied & (stat[day_idx] > team_stat)
        is_tied &= stat[day_idx] == team_stat
    rank = pa.array(
        1 + is_ahead.sum(axis=1), pa.int32(), mask=played[day_idx, team_idx] == 0
    )
    columns = {
        "played": played[day_idx, team_idx],
        "points": ranking_stats[0][day_idx, team_idx],
        "place": rank,
    }
    home = {f"home_{name}": values[: len(games)] for name, values in columns.items()}
    away = {f"away_{name}": values[len(games) :] for name, values in columns.items()}
    return pa.table({"row_id": games["row_id"], **home, **away})


def _standings_from_record_counts(counted_df: DataFrame) -> DataFrame:
    """Compute ``standings_before_match`` for leagues of any size.

    Counts the teams with each distinct record (points, goal difference, goals for) instead of
    listing every team for every day.
    """
    team_rows = to_team_rows(_with_match_day_index(counted_df))
    daily_records = materialize(_daily_team_records(team_rows))
    pre_match_records = salted_join(
        team_rows.select(*ROW_ID, "is_home", "table_id", "team", "day"),
        daily_records.select("table_id", "team", "day", "played", "before.*"),
        ["table_id", "team", "day"],
        ROW_ID,
    )
    # A team row sorts just before the count row for its record, so only better teams are counted.
    ranking_rows = materialize(
        pre_match_records.drop("team")
        .withColumn("n_teams", lit(0))
        .unionByName(_count_teams_per_record(daily_records), allowMissingColumns=True)
    )
    sort_keys = [*(-col(name) for name in _RECORD), "n_teams", *ROW_ID, "is_home"]
    ranked_df = (
        with_running_sums(
            ranking_rows, ["table_id", "day"], sort_keys, {"n_ahead": "n_teams"}
        )
        .filter(col("is_home").isNotNull())
        .withColumn("place", when(col("played") > 0, col("n_ahead") + 1).cast("int"))
    )
    return pair_sides(ranked_df, ROW_ID, ["played", "points", "place"])


def _with_match_day_index(counted_df: DataFrame) -> DataFrame:
    """Add a compact ``table_id`` per league season and a ``day`` index from 1 to ``n_days``."""
    # There is one row per day, so each window partition is bounded by the length of the season.
    season_window = Window.partitionBy(*COMPETITION)
    calendar = (
        counted_df.groupBy(*COMPETITION, "match_date")
        .agg(F.min("row_id").alias("table_id"))
        .withColumns(
            {
                "table_id": F.min("table_id").over(season_window),
                "day": row_number().over(season_window.orderBy("match_date")),
                "n_days": count("*").over(season_window).cast("int"),
            }
        )
    )
    return salted_join(
        counted_df, materialize(calendar), [*COMPETITION, "match_date"], ROW_ID
    )


def _daily_team_records(team_rows: DataFrame) -> DataFrame:
    """Return each team's cumulative record ``before`` and ``after`` each day on which it plays."""
    goals_for = zeroifnull(F.sum("gf"))
    goals_against = zeroifnull(F.sum("ga"))
    daily_totals = team_rows.groupBy("table_id", "n_days", "team", "day").agg(
        count("*").alias("played"),
        F.sum("points").alias("points"),
        (goals_for - goals_against).alias("goal_difference"),
        goals_for.alias("gf"),
    )
    team_window = Window.partitionBy("table_id", "team").orderBy("day")

    def total_after(name: str) -> Column:
        return F.sum(name).over(team_window).alias(name)

    def total_before(name: str) -> Column:
        return (F.sum(name).over(team_window) - col(name)).alias(name)

    return daily_totals.select(
        "table_id",
        "n_days",
        "team",
        "day",
        total_before("played"),
        struct(*map(total_before, _RECORD)).alias("before"),
        struct(*map(total_after, _RECORD)).alias("after"),
    )


def _count_teams_per_record(daily_records: DataFrame) -> DataFrame:
    """Count the teams (``n_teams``) with each distinct record at the start of each match day."""
    deltas = stack(lit(2), "after", lit(1), "before", -(col("played") > 0).cast("int"))
    record_window = Window.partitionBy("table_id", *_RECORD).orderBy("day")
    return (
        daily_records.select(
            "table_id", "n_days", "day", deltas.alias("record", "change")
        )
        .select("table_id", "n_days", "day", "record.*", "change")
        .groupBy("table_id", "n_days", *_RECORD, "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_teams": F.sum("change").over(record_window),
                "until": coalesce(lead("day").over(record_window), "n_days"),
            }
        )
        .filter((col("n_teams") > 0) & (col("day") < col("until")))
        .select(
            "table_id",
            explode(sequence(col("day") + 1, "until")).alias("day"),
            *_RECORD,
            "n_teams",
        )
    )
