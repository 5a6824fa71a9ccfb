"""Build the match history: cleaned matches enriched with pre-match team features."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    size,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.functions.results import home_result, is_labelled
from touchline.operators.form import prune_for_days, to_team_rows, with_form
from touchline.operators.ordered import (
    repartition_for_sort,
    with_prior_day_aggregates,
    with_rank,
)
from touchline.schema import FORM_COLUMNS, MATCH_KEY, ROW_ID
from touchline.sources.scratch import materialize

# Maps match columns to the equivalent columns already present on the home side's row.
_HOME_SIDE_COLUMN_MAP = {
    "match_date": "match_date",
    "home_team": "team",
    "away_team": "opponent",
    "fthg": "gf",
    "ftag": "ga",
}


def build_history(
    matches: DataFrame, ids: Sequence[str] = ROW_ID, only: Column | None = None
) -> DataFrame:
    """Add both sides' form and rest days to cleaned matches, preserving duplicates.

    The home row carries the match columns, so this needs one scan and two shuffles (by team, then
    by match). ``only`` filters the output; form is still computed from all matches.
    """
    sides = _to_sides_with_payload(matches, ids, lit(True) if only is None else only)
    return _build_history_from_sides(sides, matches.columns, ids)


def latest_season_history(
    matches: DataFrame, only: Column, ids: Sequence[str] = ROW_ID
) -> DataFrame:
    """Like ``build_history``, but limited to the latest season among matches satisfying ``only``.

    Other matches are shuffled only if they can affect that season's form. They are selected by
    date, because a season derived from a file name can be wrong. Row counts are collected as well,
    so the number of sort partitions scales with the input.
    """
    candidates = _latest_season_days_per_task(matches, only)
    seasons = candidates.groupBy("season").agg(
        collect_set("day").alias("days"), F.sum("n_matches").alias("n_matches")
    )
    season, days, n_matches = seasons.agg(
        F.max("season"), max_by("days", "season"), zeroifnull(F.sum("n_matches"))
    ).first()
    sides = _to_sides_with_payload(matches, ids, only & (col("season") == season))
    pruned = materialize(prune_for_days(sides, days or [], ids, 2 * n_matches))
    return _build_history_from_sides(pruned, matches.columns, ids, pruned.count())


def history_size_aggregates() -> list[Column]:
    """Return match and season count aggregates, usable as observed metrics during a write."""
    return [count("*").alias("n_rows"), size(collect_set("season")).alias("n_seasons")]


def assign_match_id(matches: DataFrame, ids: Sequence[str] = ROW_ID) -> DataFrame:
    """Add a consecutive, zero-based ``match_id`` ordered by date, home team, away team and ID."""
    ranked = with_rank(matches, [], [*MATCH_KEY, *ids], ids, "match_id")
    return ranked.withColumn("match_id", col("match_id") - 1)


def head_to_head(matches: DataFrame, ids: Sequence[str] = ROW_ID) -> DataFrame:
    """Return each match's head-to-head record from meetings on earlier dates, at either venue."""
    home = col("home_team")
    away = col("away_team")
    home_is_first = col("home_is_first")
    first_result = when(home < away, home_result()).when(home > away, -home_result())
    pairs = matches.select(
        *ids,
        "match_date",
        least(home, away).alias("first_team"),
        greatest(home, away).alias("second_team"),
        (home < away).alias("home_is_first"),
        first_result.alias("first_result"),
        when(is_labelled() & (home != away), col("match_date")).alias("meeting_date"),
    )
    outcomes = {"first_wins": 1, "n_draws": 0, "second_wins": -1}
    prior_totals = with_prior_day_aggregates(
        pairs,
        ["first_team", "second_team"],
        "match_date",
        ids,
        sums={
            name: (col("first_result") == sign).cast("int")
            for name, sign in outcomes.items()
        },
        maxima={"last_meeting": "meeting_date"},
    )
    first_wins, draws, second_wins = map(zeroifnull, outcomes)
    return prior_totals.select(
        *ids,
        (first_wins + draws + second_wins).alias("n_meetings"),
        when(home_is_first, first_wins).otherwise(second_wins).alias("home_team_wins"),
        draws.alias("n_draws"),
        when(home_is_first, second_wins).otherwise(first_wins).alias("away_team_wins"),
        "last_meeting",
    )


def _latest_season_days_per_task(matches: DataFrame, only: Column) -> DataFrame:
    """Per task, emit each ``day`` of its latest selected ``season``, plus an ``n_matches`` row.

    Any four digits in a file name parse as a season, and with more than 128 seasons Spark falls
    back to sort-based aggregation of the task's entire input to collect the days. This keeps only
    one season's days in memory at a time.
    """
    season_days = matches.select(
        when(only, col("season")).alias("season"), unix_date("match_date").alias("day")
    )
    schema = season_days.withColumn("n_matches", lit(None).cast("bigint")).schema
    arrow_schema = to_arrow_schema(schema)

    def collect_latest_days(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        latest, days, n_matches = None, set(), 0
        for batch in batches:
            n_matches += len(batch)
            season = pc.max(batch["season"]).as_py()
            if season is None:
                continue
            if latest is None or season > latest:
                latest, days = season, set()
            days.update(
                batch["day"]
                .filter(pc.equal(batch["season"], latest))
                .unique()
                .to_pylist()
            )
        rows = [{"season": latest, "day": day} for day in days]
        yield pa.RecordBatch.from_pylist(
            [*rows, {"n_matches": n_matches}], arrow_schema
        )

    return season_days.mapInArrow(collect_latest_days, schema)


def _to_sides_with_payload(
    matches: DataFrame, ids: Sequence[str], predicate: Column
) -> DataFrame:
    """Build team rows, populating the other match columns only on home rows of selected matches."""
    payload_cols = (
        name for name in matches.columns if name not in (*ids, *_HOME_SIDE_COLUMN_MAP)
    )
    payload_exprs = (
        f"if(_wanted AND is_home = 1, `{name}`, NULL) AS `{name}`"
        for name in payload_cols
    )
    sides = to_team_rows(matches.withColumn("_wanted", predicate))
    return sides.selectExpr(
        *ids,
        "_wanted",
        "is_home",
        "points",
        *_HOME_SIDE_COLUMN_MAP.values(),
        *payload_exprs,
    )


def _build_history_from_sides(
    sides: DataFrame, columns: Sequence[str], ids: Sequence[str], n_sides: int = 0
) -> DataFrame:
    """Compute form and copy the away form onto the home row, returning one row per match."""
    match_window = Window.partitionBy(*ids).orderBy("is_home")
    away_form = {f"away_{name}": lag(name).over(match_window) for name in FORM_COLUMNS}
    selected = with_form(sides, ids, n_rows=n_sides).where("_wanted")
    paired = repartition_for_sort(selected, ids, n_sides).withColumns(away_form)
    return paired.where("is_home = 1").selectExpr(
        *(f"`{_HOME_SIDE_COLUMN_MAP.get(name, name)}` AS `{name}`" for name in columns),
        *(f"{name} AS home_{name}" for name in FORM_COLUMNS),
        *away_form,
    )
