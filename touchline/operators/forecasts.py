"""Forecast fixtures and final standings from attack and defence ratings."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from touchline.functions.poisson import result_probabilities
from touchline.functions.probabilities import predict_label
from touchline.functions.results import DRAW, LOSS, WIN
from touchline.operators.layout import get_existing_columns
from touchline.operators.ordered import top_n_per_group
from touchline.operators.season_ratings import attack_defence_ratings, goal_baselines
from touchline.operators.skew import Salt, salted_join
from touchline.operators.standings import COMPETITION
from touchline.schema import GOAL_COLUMNS, MATCH_KEY, PROBABILITY_COLUMNS, ROW_ID
from touchline.sources.scratch import materialize

# Each league season's trials are split into this many shards. One task runs all shards, unless the
# season has enough remaining pairings to justify one task per shard.
_SIMULATION_SHARDS = 8
_MAX_PAIRINGS_FOR_ONE_TASK = 2000
_PLACE_COUNTS_SCHEMA = "league string, season string, team string, points bigint, n_open bigint, place int, n bigint"


def forecast_goals(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Add expected ``home_goals`` and ``away_goals``, result probabilities and ``pred_ftr``.

    Expected goals are season baseline * team attack * opponent defence, all estimated from
    ``matches``. Unrated teams default to average; fixtures in unrated seasons get nulls. Odds are
    not used, so missing odds do not affect the forecast.
    """
    fixtures = materialize(fixtures)
    # Safe to collect: file names and dates allow fewer than 20,000 distinct seasons.
    seasons = [season for (season,) in fixtures.select("season").distinct().collect()]
    columns = get_existing_columns(
        matches, [*COMPETITION, "home_team", "away_team", *GOAL_COLUMNS]
    )
    matches = materialize(matches.filter(col("season").isin(seasons)).select(*columns))
    ratings = attack_defence_ratings(matches).select(
        "season", "team", "attack", "defence"
    )
    rated = fixtures.join(broadcast(goal_baselines(matches)), "season", "left")
    for side in ("home", "away"):
        keys = ["season", f"{side}_team"]
        rating_cols = [f"{side}_attack", f"{side}_defence"]
        rated = Salt(fixtures, keys, ROW_ID).join(
            rated, ratings.toDF(*keys, *rating_cols), "left"
        )
        rated = rated.fillna(1.0, rating_cols)
    expected = rated.selectExpr(
        *fixtures.columns,
        "home_mean * home_attack * away_defence AS home_goals",
        "away_mean * away_attack * home_defence AS away_goals",
    )
    forecasts = expected.withColumn(
        "chances", result_probabilities("home_goals", "away_goals")
    )
    return forecasts.select(*expected.columns, "chances.*").withColumn(
        "pred_ftr", predict_label()
    )


def simulate_final_standings(
    standings: DataFrame, forecasts: DataFrame, n_trials: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate each team's ``probability`` of finishing in each ``place`` by simulation.

    Covers every league season with remaining fixtures, and includes each team's current ``points``
    and remaining fixture count (``n_open``).

    Fixtures in ``forecasts`` between two different teams in the same standings are deduplicated
    and simulated ``n_trials`` times. Ties on points are broken by current goal difference, then
    goals scored. The standard error is at most 0.5 / sqrt(n_trials), and results are reproducible.
    """
    deduped = top_n_per_group(forecasts, [*COMPETITION, *MATCH_KEY], ROW_ID)
    # Fixtures with the same pairing have identical probabilities. Aggregating them ensures that a
    # task never receives more rows than it returns.
    pairings = materialize(
        deduped.filter(
            "home_team != away_team AND pred_ftr IS NOT NULL AND league IS NOT NULL"
        )
        .groupBy(*COMPETITION, "home_team", "away_team")
        .agg(
            count("*").alias("n_meetings"),
            *(F.max(name).alias(name) for name in PROBABILITY_COLUMNS),
        )
    )
    shards = list(range(_SIMULATION_SHARDS))
    splits = when(
        count("*") > _MAX_PAIRINGS_FOR_ONE_TASK, lit([[shard] for shard in shards])
    )
    task_shards = pairings.groupBy(*COMPETITION).agg(
        splits.otherwise(lit([shards])).alias("shares")
    )
    trials_per_shard = -(-n_trials // _SIMULATION_SHARDS)

    def group_by_task(df: DataFrame, *team_cols: str) -> GroupedData:
        joined = salted_join(df, task_shards, COMPETITION, [*COMPETITION, *team_cols])
        tasks = (
            materialize(joined).withColumn("lanes", explode("shares")).drop("shares")
        )
        return tasks.groupBy(*COMPETITION, "lanes")

    def simulate_group(key: tuple, table: pa.Table, fixtures: pa.Table) -> pa.Table:
        shard_keys = (
            [str(part).encode() for part in (*key[:-1], shard)] for shard in key[-1]
        )
        rngs = [
            np.random.default_rng([seed, *map(zlib.crc32, parts)])
            for parts in shard_keys
        ]
        return _simulate_place_counts(
            table.sort_by("team"), fixtures, trials_per_shard, rngs
        )

    left = group_by_task(standings, "team")
    right = group_by_task(pairings, "home_team", "away_team")
    place_counts = left.cogroup(right).applyInArrow(
        simulate_group, _PLACE_COUNTS_SCHEMA
    )
    probability = (F.sum("n") / (trials_per_shard * _SIMULATION_SHARDS)).alias(
        "probability"
    )
    return place_counts.groupBy(*COMPETITION, "team", "place", "points", "n_open").agg(
        probability
    )


def _simulate_place_counts(
    table: pa.Table,
    fixtures: pa.Table,
    trials_per_shard: int,
    rngs: list[np.random.Generator],
) -> pa.Table:
    """Count how often each team in ``table`` finishes in each place, running one shard per RNG."""
    n_teams = len(table)
    for side in ("home", "away"):
        fixtures = fixtures.append_column(
            side, pc.index_in(fixtures[f"{side}_team"], table["team"])
        )
    fixtures = fixtures.drop_null().sort_by(
        [("home", "ascending"), ("away", "ascending")]
    )
    pairings = fixtures.select(
        ["home", "away", "n_meetings", "pred_proba_a", "pred_proba_d"]
    )
    buffer = np.empty((len(rngs), trials_per_shard))
    shards = list(zip(rngs, buffer, strict=True))
    samples = buffer.ravel()
    points_gained = np.zeros((n_teams, buffer.size), np.int32)
    n_open = np.zeros(n_teams, np.int64)
    for home, away, n_meetings, p_away, p_draw in zip(
        *pairings.to_pydict().values(), strict=True
    ):
        for _ in range(n_meetings):
            for rng, shard_buffer in shards:
                rng.random(out=shard_buffer)
            lost = (samples < p_away).view(np.int8)
            won = (samples >= p_away + p_draw).view(np.int8)
            points_gained[home] += DRAW + (WIN - DRAW) * won + (LOSS - DRAW) * lost
            points_gained[away] += DRAW + (WIN - DRAW) * lost + (LOSS - DRAW) * won
        n_open[home] += n_meetings
        n_open[away] += n_meetings

    scored = table["gf"].to_numpy()
    conceded = table["ga"].to_numpy()
    _, tiebreaker = np.unique(
        np.column_stack([scored - conceded, scored]), axis=0, return_inverse=True
    )
    rank_keys = (
        table["points"].to_numpy()[:, None] + points_gained
    ) * n_teams + tiebreaker[:, None]
    # Downcasting to the smallest dtypes that fit makes the pairwise comparison several times faster.
    rank_keys = rank_keys.astype(
        np.min_scalar_type(-1 - np.abs(rank_keys).max(initial=0))
    )
    ranks = (
        (rank_keys > key).sum(axis=0, dtype=np.min_scalar_type(n_teams))
        for key in rank_keys
    )
    counts = [np.bincount(team_ranks, minlength=n_teams) for team_ranks in ranks]
    teams = table.select([*COMPETITION, "team", "points"]).append_column(
        "n_open", [n_open]
    )
    result = teams.take(np.repeat(np.arange(n_teams), n_teams))
    result = result.append_column(
        "place", [np.tile(np.arange(1, n_teams + 1, dtype=np.int32), n_teams)]
    )
    result = result.append_column("n", [np.array(counts, np.int64).ravel()])
    return result if len(fixtures) else result[:0]
