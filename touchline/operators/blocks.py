"""Pack each season's team pairings into small blocks that can be processed independently.

Teams mostly play within their league, so each league season forms one block. A team that appears in
a single block can be solved for locally. Only shared teams, which appear in several blocks, need a
distributed solve. Leagues are only a partitioning heuristic: a large league is split into several
blocks, and the ratings are the same for any partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from touchline import settings
from touchline.operators.layout import ensure_columns
from touchline.operators.skew import Salt, salted_join
from touchline.sources.scratch import ScratchTableManager

SEASON_TEAM = ["season", "team"]

# A block's equations form a dense matrix, so capping its team count bounds the cost of solving it.
MAX_BLOCK_TEAMS = 48

_MAX_BLOCK_PAIRINGS = MAX_BLOCK_TEAMS * (MAX_BLOCK_TEAMS - 1) // 2
_BLOCKS_PER_TASK = 4000
_LEAGUE = ["season", "league"]


def by_first_team_venue(if_home: Column, if_away: Column) -> Column:
    """Return ``if_home`` if the team whose name sorts first is at home, otherwise ``if_away``."""
    return when(col("home_team") < col("away_team"), if_home).otherwise(if_away)


class Blocks:
    """Team pairings grouped into blocks.

    ``rows`` has one row per ``block``, with its ``season``, ``teams`` and ``pairings``. Each pairing
    holds the indices in ``teams`` of its ``first`` and ``second`` team, and the ``sums`` over their
    matches. ``shared_teams`` lists the teams that appear in several blocks of a season.
    """

    def __init__(self, matches: DataFrame, **sums: Column):
        scratch = ScratchTableManager()
        team_cols = "home_team", "away_team"
        pairings = (
            ensure_columns(matches, ["league"], "string")
            .groupBy(
                *_LEAGUE,
                least(*team_cols).alias("first"),
                greatest(*team_cols).alias("second")
            )
            .agg(
                *(
                    F.sum(value.cast("bigint")).alias(name)
                    for name, value in sums.items()
                )
            )
        )
        self.rows = scratch.replace(
            "blocks", _pack_blocks(scratch.replace("blocks", pairings), list(sums))
        )
        memberships = self.rows.select(
            "season", "block", posexplode("teams").alias("place", "team")
        )
        shared_teams = (
            memberships.groupBy(*SEASON_TEAM).count().filter("count > 1").drop("count")
        )
        shared_memberships = salted_join(
            memberships, shared_teams, SEASON_TEAM, ["block"], "left_semi"
        )
        self._shared_seats = scratch.replace("seats", shared_memberships)
        self.shared_teams = self._shared_seats.select(*SEASON_TEAM).distinct()

    @property
    def spread(self) -> DataFrame:
        """``rows`` repartitioned based on row count, since blocks are small but costly to solve."""
        num_tasks = settings.n_tasks(
            self.rows.sparkSession, self.rows.count(), _BLOCKS_PER_TASK
        )
        return self.rows.repartition(num_tasks, "block")

    def with_shared(
        self, blocks: DataFrame, team_values: DataFrame | None = None
    ) -> DataFrame:
        """Add ``shared``, a sorted array of each shared team's index (``place``) and values."""
        memberships = self._shared_seats
        if team_values is not None:
            memberships = memberships.join(
                team_values.hint("shuffle_hash"), SEASON_TEAM
            )
        team_struct = struct(
            "place", *memberships.drop(*SEASON_TEAM, "block", "place").columns
        )
        shared_by_block = memberships.groupBy("block").agg(
            sort_array(collect_list(team_struct)).alias("shared")
        )
        joined = blocks.join(shared_by_block.hint("shuffle_hash"), "block", "left")
        return joined.withColumn("shared", coalesce("shared", array()))


def _pack_blocks(pairings: DataFrame, sums: list[str]) -> DataFrame:
    pair_cols = ["first", "second"]
    row_number = F.row_number().over(
        Window.partitionBy(*_LEAGUE, "slice").orderBy(*pair_cols)
    )
    teams = array_union("pairings.first", "pairings.second")
    chunk_size = when(size(teams) <= MAX_BLOCK_TEAMS, size("pairings"))
    chunk_starts = sequence(lit(1), size("pairings"), "length")

    def to_indexed_pairing(pairing: Column) -> Column:
        team_indices = (
            (array_position("teams", pairing[name]) - 1).cast("int").alias(name)
            for name in pair_cols
        )
        return struct(*team_indices, *(pairing[name].alias(name) for name in sums))

    return (
        pairings.withColumn("slice", Salt(pairings, _LEAGUE, pair_cols).slice_number)
        .withColumn("part", floor((row_number - 1) / _MAX_BLOCK_PAIRINGS))
        .groupBy(*_LEAGUE, "slice", "part")
        .agg(collect_list(struct(*pair_cols, *sums)).alias("pairings"))
        .withColumn("length", chunk_size.otherwise(MAX_BLOCK_TEAMS // 2))
        .withColumn(
            "pieces",
            transform(chunk_starts, lambda start: F.slice("pairings", start, "length")),
        )
        .select("season", explode_outer("pieces").alias("pairings"))
        .withColumn("teams", teams)
        .withColumn("pairings", transform("pairings", to_indexed_pairing))
        .withColumn("block", monotonically_increasing_id())
    )
