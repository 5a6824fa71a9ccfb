"""Elo ratings updated at the end of each calendar month.

Months must be processed in order, but matches within a month are independent. Each month runs as
one job, which applies the previous month's updates and joins the ratings to its matches. The ratings
table grows with the number of teams, so it is never broadcast, and numeric team IDs keep rows small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    try_divide,
    zeroifnull,
)

from touchline.functions.dates import month_index
from touchline.functions.results import home_result, is_labelled
from touchline.operators.skew import Salt
from touchline.schema import ROW_ID
from touchline.sources.scratch import materialize, create_scratch_dir

_SIDES = ("home", "away")


@dataclass(frozen=True)
class EloRules:
    """Parameters of the Elo rating system.

    A team's monthly rating change is ``k`` times the sum of its actual minus expected scores. ``k``
    is reduced so that ``k`` times the match count never exceeds ``monthly_cap``, which keeps ratings
    stable for teams with many matches.
    """

    start: float = 1500.0
    home_advantage: float = 60.0
    scale: float = 400.0
    k: float = 20.0
    monthly_cap: float = 700.0

    def home_expected(self, home_elo: Column, away_elo: Column) -> Column:
        """Return the home team's expected score."""
        return 1 / (
            1 + 10.0 ** ((away_elo - home_elo - self.home_advantage) / self.scale)
        )


def elo_ratings(
    matches: DataFrame, ids: Sequence[str] = ROW_ID, rules: EloRules = EloRules()
) -> DataFrame:
    """Return both teams' pre-match ratings for each match with a result and two distinct teams."""
    valid_matches = materialize(
        matches.filter(is_labelled() & (col("home_team") != col("away_team"))).select(
            *ids,
            month_index().alias("month"),
            "home_team",
            "away_team",
            ((home_result() + 1) / 2).alias("home_score"),
        )
    )
    spark = valid_matches.sparkSession
    scratch_dir = create_scratch_dir(valid_matches.sparkSession)
    encoded_df = _with_team_ids(valid_matches, ids)
    encoded_df.hint("rebalance", "month").write.partitionBy("month").parquet(
        f"{scratch_dir}/games"
    )
    read_matches = spark.read.schema(encoded_df.drop("month").schema).parquet

    updater = _MonthlyUpdate(read_matches(f"{scratch_dir}/games"), ids, rules)
    state, paths = updater.empty_ledger, []
    read_state = spark.read.schema(state.schema).parquet
    for month in sorted(
        month for (month,) in valid_matches.select("month").distinct().collect()
    ):
        paths.append(f"{scratch_dir}/ledgers/{month}")
        updater.advance(
            state, read_matches(f"{scratch_dir}/games/month={month}")
        ).write.parquet(paths[-1])
        state = read_state(paths[-1])
    rated_matches = read_state(*paths).filter(col("home_team").isNotNull())
    expected_score = rules.home_expected(col("home_elo"), col("away_elo")).alias(
        "home_expected"
    )
    return rated_matches.select(*ids, "home_elo", "away_elo", expected_score)


def _with_team_ids(matches: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Replace each team name with a unique numeric ID."""
    team_names = matches.select(explode(array("home_team", "away_team"))).distinct()
    team_ids = materialize(
        team_names.withColumn("number", monotonically_increasing_id())
    )
    encoded_df = matches
    for team_col in (f"{side}_team" for side in _SIDES):
        lookup = team_ids.toDF(team_col, "number").hint("shuffle_hash")
        encoded_df = Salt(matches, [team_col], ids).join(encoded_df, lookup)
        encoded_df = encoded_df.withColumn(team_col, col("number")).drop("number")
    return encoded_df


class _MonthlyUpdate:
    """The query plan for one monthly rating update. Its expressions are built only once.

    A month's state table (ledger) has two kinds of rows: its matches with both teams' ratings, and
    the current ``elo`` of each ``team`` seen in an earlier month.
    """

    def __init__(self, all_matches: DataFrame, ids: Sequence[str], rules: EloRules):
        self._salts = {
            side: Salt(all_matches, [f"{side}_team"], ids) for side in _SIDES
        }
        initial_elo = lit(rules.start).cast("double")
        self._debuts = {
            f"{side}_elo": coalesce(f"{side}_elo", initial_elo) for side in _SIDES
        }
        self.empty_ledger = all_matches.limit(0).withColumns(
            {
                **dict.fromkeys([*self._debuts, "elo"], initial_elo),
                "team": col("home_team"),
            }
        )
        residual = col("home_score") - rules.home_expected(
            col("home_elo"), col("away_elo")
        )
        team_residuals = stack(
            lit(2), coalesce("team", "home_team"), residual, "away_team", -residual
        )
        self._sides = team_residuals.alias("team", "surprise")

        k_factor = least(
            lit(rules.k), try_divide(lit(rules.monthly_cap), count("surprise"))
        )
        elo_delta = zeroifnull(k_factor * F.sum("surprise"))
        self._settled = (coalesce(F.max("elo"), initial_elo) + elo_delta).alias("elo")

    def advance(self, previous_state: DataFrame, matches: DataFrame) -> DataFrame:
        """Build a month's state from its matches and the previous state. Inactive teams keep their rating."""
        team_rows = previous_state.select(self._sides, "elo").filter("team IS NOT NULL")
        ratings = team_rows.groupBy("team").agg(self._settled)
        for side, salt in self._salts.items():
            lookup = ratings.toDF(f"{side}_team", f"{side}_elo").hint("shuffle_hash")
            matches = salt.join(matches, lookup, "left")
        return matches.withColumns(self._debuts).unionByName(
            ratings, allowMissingColumns=True
        )
