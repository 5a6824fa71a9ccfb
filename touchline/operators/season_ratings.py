"""Per-season team ratings, adjusted for opponent strength.

Seasons are rated independently. Within a season, a team is identified by its exact name across
leagues. Teams that appear in only one block are eliminated locally, and the remaining equations,
those of the shared teams, are solved across the cluster.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    size,
    substr,
    when,
)

from touchline.functions.results import is_labelled
from touchline.operators import goal_blocks
from touchline.operators.blocks import SEASON_TEAM, Blocks, by_first_team_venue
from touchline.operators.equations import LinearSystem
from touchline.operators.goal_blocks import (
    ATTACK,
    DEFENCE,
    GOAL_RESIDUAL,
    MAX_NEWTON_STEPS,
    PRIOR_GOALS,
)
from touchline.sources.scratch import ScratchTableManager, materialize

# Solver tolerance. The error in any Colley rating is at most half of this value.
_COLLEY_RESIDUAL = 2e-6

_HAS_SCORE_SQL = "home_team != away_team AND fthg >= 0 AND ftag >= 0"

# For each team in a block, its head-to-head record against each opponent.
_MEETINGS_SQL = """transform(teams, (team, i) -> transform(
    filter(pairings, p -> p.first = i OR p.second = i),
    p -> struct(
        p.first + p.second - i AS other,
        p.n_matches AS n_matches,
        if(p.first = i, p.first_won, p.second_won) AS won,
        if(p.first = i, p.second_won, p.first_won) AS lost)))"""

_RECORDS_SQL = """transform(meetings, own -> struct(
    aggregate(own.n_matches, 0L, (total, n) -> total + n) AS n_matches,
    aggregate(own.won, 0L, (total, n) -> total + n) AS won,
    aggregate(own.lost, 0L, (total, n) -> total + n) AS lost))"""

# The augmented Colley matrix for the ratings minus 0.5, with the right-hand side as the last
# column. The 2 on a shared team's diagonal is added later, once across all of its blocks.
_COLLEY_MATRIX_SQL = """transform(
    transform(meetings, own -> map_from_arrays(own.other, own.n_matches)),
    (against, i) -> array_append(
        transform(teams, (team, j) -> double(if(
            i = j,
            records[i].n_matches + if(array_contains(shared.place, i), 0, 2),
            -coalesce(try_element_at(against, j), 0L)))),
        (records[i].won - records[i].lost) / 2))"""

# Gauss-Jordan elimination of the block's local teams, after which each equation involves only its
# own team and shared ones. The matrix is diagonally dominant, so it needs no pivoting.
_ELIMINATION_SQL = """aggregate(
    array_except(sequence(0, size(teams) - 1), shared.place),
    matrix,
    (m, k) -> transform(
        transform(m, (equation, i) -> if(i = k, 0D, equation[k] / m[k][k])),
        (factor, i) -> if(factor = 0, m[i], zip_with(m[i], m[k], (a, b) -> a - factor * b))),
    m -> transform(m, (equation, i) -> struct(
        equation[i] AS diagonal,
        equation[size(teams)] AS target,
        transform(shared.place, j -> if(i = j, 0D, equation[j])) AS weights)))"""

_SHARED_EQUATIONS_SQL = """inline(transform(shared.place, i -> struct(
    teams[i] AS unknown,
    equations[i].diagonal AS diagonal,
    equations[i].target AS target,
    filter(
        zip_with(
            shared.place, equations[i].weights, (j, w) -> struct(teams[j] AS other, w AS weight)),
        link -> link.weight != 0) AS links)))"""

_BACK_SUBSTITUTION_SQL = """inline(transform(equations, (equation, i) -> struct(
    teams[i] AS team,
    records[i] AS record,
    coalesce(
        get(filter(shared, seat -> seat.place = i), 0).x,
        aggregate(
            zip_with(equation.weights, shared.x, (w, x) -> w * x),
            equation.target,
            (rest, term) -> rest - term) / equation.diagonal) AS x)))"""


def colley_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Colley rating from its wins and losses; a season's ratings average 0.5.

    The ratings solve a linear system in which, for every team, ``(2 + matches) * rating`` equals
    ``1 + (won - lost) / 2`` plus the rating of the opponent in each match.
    """
    home_won = col("ftr") == "H"
    away_won = col("ftr") == "A"
    blocks = Blocks(
        matches.filter(is_labelled() & (col("home_team") != col("away_team"))),
        n_matches=lit(1),
        first_won=by_first_team_venue(home_won, away_won),
        second_won=by_first_team_venue(away_won, home_won),
    )
    reduced_blocks = materialize(
        blocks.with_shared(blocks.spread)
        .withColumn("meetings", expr(_MEETINGS_SQL))
        .withColumn("records", expr(_RECORDS_SQL))
        .withColumn("matrix", expr(_COLLEY_MATRIX_SQL))
        .withColumn("equations", expr(_ELIMINATION_SQL))
        .select("season", "block", "teams", "shared", "records", "equations")
    )
    partial_equations = materialize(
        reduced_blocks.selectExpr("season", _SHARED_EQUATIONS_SQL)
    )
    unknowns = partial_equations.groupBy("season", "unknown").agg(
        (2 + F.sum("diagonal")).alias("diagonal"), F.sum("target").alias("target")
    )
    links = partial_equations.select("season", "unknown", inline("links"))
    with closing(LinearSystem(links, ScratchTableManager())) as system:
        solution = system.solve(unknowns, _COLLEY_RESIDUAL)
    totals = (
        F.sum(f"record.{name}").alias(name) for name in ("n_matches", "won", "lost")
    )
    shared_ratings = solution.selectExpr("season", "unknown AS team", "x")
    return (
        blocks.with_shared(reduced_blocks.drop("shared"), shared_ratings)
        .selectExpr("season", _BACK_SUBSTITUTION_SQL)
        .groupBy(*SEASON_TEAM)
        .agg(*totals, (0.5 + F.max("x")).alias("rating"))
    )


def attack_defence_ratings(matches: DataFrame) -> DataFrame:
    """Fit attack and defence ratings from goals; 1 is average, and lower defence is better.

    A team's expected goals are the season's mean home or away goals times its attack times the
    opponent's defence. The ratings make every team's expected goals, for and against, match the
    observed ones once ``PRIOR_GOALS`` are added. They are fitted by Newton's method in log space.
    """
    blocks = Blocks(
        matches.filter(_HAS_SCORE_SQL),
        first_at_home=by_first_team_venue(lit(1), lit(0)),
        second_at_home=by_first_team_venue(lit(0), lit(1)),
        first_goals=by_first_team_venue(col("fthg"), col("ftag")),
        second_goals=by_first_team_venue(col("ftag"), col("fthg")),
        home_goals=col("fthg"),
    )
    # Safe to broadcast: one row per season, and names and dates allow fewer than 20,000 seasons.
    blocks_with_baselines = blocks.spread.join(
        broadcast(_block_baselines(blocks.rows)), "season"
    ).persist()
    try:
        shared_ratings = _fit_shared_teams(blocks, blocks_with_baselines)
    finally:
        blocks_with_baselines.unpersist()
    totals = (F.sum(name).alias(name) for name in ("n_matches", "gf", "ga"))
    return (
        blocks.with_shared(blocks_with_baselines, shared_ratings)
        .mapInArrow(goal_blocks.team_ratings, goal_blocks.TEAM_RATINGS_SCHEMA)
        .groupBy(*SEASON_TEAM)
        .agg(
            *totals, F.max("attack").alias("attack"), F.max("defence").alias("defence")
        )
    )


def goal_baselines(matches: DataFrame) -> DataFrame:
    """Return each rated season's ``home_mean`` and ``away_mean``: goals between average teams."""
    means = avg("fthg").alias("home_mean"), avg("ftag").alias("away_mean")
    return matches.filter(_HAS_SCORE_SQL).groupBy("season").agg(*means)


def _block_baselines(blocks: DataFrame) -> DataFrame:
    """Compute ``goal_baselines`` from the blocks, avoiding another pass over the matches."""

    def sum_field(name: str) -> Column:
        return F.sum(
            aggregate(f"pairings.{name}", lit(0).cast("bigint"), lambda acc, x: acc + x)
        )

    n_matches = sum_field("first_at_home") + sum_field("second_at_home")
    away_goals = (
        sum_field("first_goals") + sum_field("second_goals") - sum_field("home_goals")
    )
    return blocks.groupBy("season").agg(
        (sum_field("home_goals") / n_matches).alias("home_mean"),
        (away_goals / n_matches).alias("away_mean"),
    )


def _fit_shared_teams(blocks: Blocks, blocks_with_baselines: DataFrame) -> DataFrame:
    """Fit the shared teams' ``attack`` and ``defence``, refitting their blocks at each step."""
    rating = col("rating")
    observed = col("real")
    exposure = col("exposure")
    equation_columns = {
        "diagonal": exposure / rating + col("weight"),
        "target": exposure * log(observed / (rating * exposure)),
    }
    updated_rating = rating * exp(
        greatest(least(col("x") / rating, lit(1.0)), lit(-1.0))
    )
    rating_columns = [
        F.max(when(col("unknown").startswith(role), updated_rating)).alias(name)
        for role, name in ((ATTACK, "attack"), (DEFENCE, "defence"))
    ]
    scratch_tables = ScratchTableManager()
    shared_ratings = blocks.shared_teams.withColumns(
        {"attack": lit(1.0), "defence": lit(1.0)}
    )
    for _ in range(MAX_NEWTON_STEPS):
        coupled_blocks = blocks.with_shared(
            blocks_with_baselines, shared_ratings
        ).filter(size("shared") > 0)
        links = coupled_blocks.mapInArrow(
            goal_blocks.shared_links, goal_blocks.SHARED_LINKS_SCHEMA
        )
        links = scratch_tables.replace("links", links)
        unknowns = (
            links.filter("unknown = other")
            .groupBy("season", "unknown")
            .agg(
                F.max(rating).alias("rating"),
                F.sum("weight").alias("weight"),
                (PRIOR_GOALS + F.sum("goals")).alias("real"),
                (PRIOR_GOALS + F.sum(exposure)).alias("exposure"),
            )
        )
        max_residual = (
            unknowns.agg(F.max(F.abs(observed / rating - exposure))).first()[0] or 0.0
        )
        if max_residual <= GOAL_RESIDUAL:
            return shared_ratings
        with closing(
            LinearSystem(links.filter("unknown != other"), scratch_tables)
        ) as system:
            solution = system.solve(
                unknowns.withColumns(equation_columns), _step_tolerance(max_residual)
            )
        shared_ratings = solution.groupBy(
            "season", substr("unknown", lit(2)).alias("team")
        ).agg(*rating_columns)
    raise ArithmeticError(
        f"the ratings did not settle in {MAX_NEWTON_STEPS} Newton steps"
    )


def _step_tolerance(max_residual: float) -> float:
    """Return the linear solver tolerance, looser for early Newton steps as they are approximate."""
    return max(min(max_residual, PRIOR_GOALS) / 100, GOAL_RESIDUAL / 2)
