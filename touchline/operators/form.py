"""Team form features: rolling aggregates over each team's previous matches.

Teams are identified by exact name across leagues, seasons and venues. Nulls count towards the
window size but add nothing to a sum, and a sum with no non-null values is null. ``ids`` names the
columns that uniquely identify a match row; they break ties between duplicate matches.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    last,
    lit,
    min_by,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from touchline.functions.columns import ColumnOrName, as_column
from touchline.functions.results import form_letter, points_for_side
from touchline.operators.cleaning import parse_match_date
from touchline.operators.ordered import (
    top_n_per_group,
    repartition_for_sort,
    with_trailing_window,
)
from touchline.operators.skew import salted_join
from touchline.schema import FORM_COLUMNS, ROW_ID

# Form window size in matches, and the default rest days for a team's first match.
FORM_SPAN = 5
DEBUT_REST_DAYS = 7

_MEASURES = ("points", "gf", "ga")
_TEAM_DAY = ["team", "match_date"]
_MAX_PRUNED_GAPS = 16
_BATCHES_PER_CHUNK = 16
_MIN_UNIX_DAY = -(2**31)


def to_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, adding ``is_home`` (1 or 0), ``team`` and ``opponent``."""
    return matches.withColumn("is_home", explode(lit([1, 0]))).withColumns(
        {
            "team": by_venue("home_team", "away_team"),
            "opponent": by_venue("away_team", "home_team"),
        }
    )


def to_team_rows(matches: DataFrame) -> DataFrame:
    """Explode played matches into sides with goals for (``gf``), against (``ga``) and ``points``."""
    return to_sides(matches).withColumns(
        {
            "gf": by_venue("fthg", "ftag"),
            "ga": by_venue("ftag", "fthg"),
            "points": points_for_side("ftr", col("is_home") == 1),
        }
    )


def by_venue(home_value: ColumnOrName, away_value: ColumnOrName) -> Column:
    """Return ``home_value`` for home rows and ``away_value`` otherwise."""
    return when(col("is_home") == 1, as_column(home_value)).otherwise(
        as_column(away_value)
    )


def pair_sides(
    sides: DataFrame, ids: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot sides to one row per match, prefixing ``columns`` with ``home_`` and ``away_``."""
    side_conditions = {"home": col("is_home") == 1, "away": col("is_home") == 0}
    # A match's two sides are rarely in the same partition, so map-side aggregation would be wasted.
    return (
        sides.repartition(*ids)
        .groupBy(*ids)
        .agg(
            *(
                F.max(when(is_side, col(name))).alias(f"{side}_{name}")
                for side, is_side in side_conditions.items()
                for name in columns
            )
        )
    )


def appearance_order(ids: Sequence[str] = ROW_ID) -> list[Column]:
    """Return the sort keys for a team's rows: date, home before away, opponent, then ID."""
    return [col("match_date"), -col("is_home"), col("opponent"), *map(col, ids)]


def rest_days(
    previous_date: ColumnOrName, default_rest: int = DEBUT_REST_DAYS
) -> Column:
    """Return the number of days from the team's previous match to ``match_date``, uncapped."""
    return coalesce(datediff("match_date", previous_date), lit(default_rest)).cast(
        "double"
    )


def rolling_sums(window: WindowSpec, template: str) -> dict[str, Column]:
    """Sum points, goals for and goals against over a window, naming each with a ``{}`` template."""
    return {
        template.format(name): F.sum(name).over(window).cast("double")
        for name in _MEASURES
    }


def with_form(
    team_rows: DataFrame,
    ids: Sequence[str] = ROW_ID,
    span: int = FORM_SPAN,
    default_rest: int = DEBUT_REST_DAYS,
    n_rows: int = 0,
) -> DataFrame:
    """Add ``prev_date``, ``rest_days`` and rolling sums over the team's ``span`` preceding rows.

    ``n_rows``, if known, is used to size the sort partitions.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        sums = rolling_sums(window.rowsBetween(-span, -1), f"{{}}_last{span}")
        return {"prev_date": lag("match_date").over(window), **sums}

    form = with_trailing_window(
        team_rows, ["team"], appearance_order(ids), ids, span, build_columns, n_rows
    )
    return form.withColumn("rest_days", rest_days("prev_date", default_rest))


def with_form_spans(
    team_rows: DataFrame, spans: Sequence[int], ids: Sequence[str] = ROW_ID
) -> DataFrame:
    """Add rolling sums over preceding rows for each window size in ``spans``, using one sort."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        sums = {}
        for span in spans:
            sums |= rolling_sums(window.rowsBetween(-span, -1), f"{{}}_last{span}")
        return sums

    return with_trailing_window(
        team_rows, ["team"], appearance_order(ids), ids, max(spans), build_columns
    )


def recent_load(team_rows: DataFrame, days: int) -> DataFrame:
    """Count the matches played 1 to ``days`` days earlier, per team and match date."""
    # With one row per team and day, the date range bounds the window partition size regardless of
    # the team's match count.
    window = (
        Window.partitionBy("team")
        .orderBy(unix_date("match_date"))
        .rangeBetween(-days, -1)
    )
    match_count = zeroifnull(F.sum("count").over(window)).alias(f"matches_{days}_days")
    return team_rows.groupBy(*_TEAM_DAY).count().select(*_TEAM_DAY, match_count)


def form_windows(
    team_rows: DataFrame,
    spans: Sequence[int] = (3, 10, 20),
    load_days: int = 14,
    ids: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Build candidate features per team row: form over several windows and recent match count."""
    form = with_form_spans(team_rows, spans, ids)
    sum_cols = [f"{name}_last{span}" for span in spans for name in _MEASURES]
    return salted_join(form, recent_load(team_rows, load_days), _TEAM_DAY, ids).select(
        *ids, "is_home", "team", *sum_cols, f"matches_{load_days}_days"
    )


def venue_form(
    team_rows: DataFrame, ids: Sequence[str] = ROW_ID, span: int = FORM_SPAN
) -> DataFrame:
    """Return the home team's home form and the away team's away form for each match."""
    form = with_trailing_window(
        team_rows,
        ["team", "is_home"],
        ["match_date", "opponent", *ids],
        ids,
        span,
        lambda window: rolling_sums(window.rowsBetween(-span, -1), "venue_{}"),
    )
    return pair_sides(form, ids, [f"venue_{name}" for name in _MEASURES])


def latest_appearances(
    team_rows: DataFrame, keys: Sequence[str], ids: Sequence[str] = ROW_ID
) -> DataFrame:
    """Return the latest ``FORM_SPAN`` rows per group, ranked by ``recency`` (1 is the latest)."""
    newest_first = [column.desc() for column in appearance_order(ids)]
    return top_n_per_group(team_rows, keys, newest_first, FORM_SPAN, position="recency")


def prune_for_days(
    team_rows: DataFrame,
    days: Collection[int],
    ids: Sequence[str] = ROW_ID,
    n_rows: int = 0,
) -> DataFrame:
    """Prune rows that cannot affect form on the given Unix days, to reduce shuffle size.

    Drops all rows after the last day and, in the widest gaps between days, all but each team's
    latest five. Pruning per gap prevents one outlier date from retaining years of later rows.

    If a team's rows are scattered, as in a table ordered by date, most can only be pruned after
    the shuffle. ``n_rows``, if known, is used to size the post-shuffle sort partitions.
    """
    day = unix_date("match_date")
    bounds = [_MIN_UNIX_DAY, *sorted(days)]
    widest_gaps = sorted(pairwise(bounds), key=lambda gap: gap[0] - gap[1])[
        :_MAX_PRUNED_GAPS
    ]
    gap_id = coalesce(
        *(when((day > start) & (day < end), end) for start, end in widest_gaps),
        lit(None).cast("int"),
    )
    singleton_key = when(col("_gap").isNull(), struct(*ids))
    tagged = team_rows.filter(day <= bounds[-1]).withColumn("_gap", gap_id)
    keys = ["team", "_gap", "_alone"]
    grouped = (
        _prune_in_chunks(tagged, ids)
        .withColumn("_alone", singleton_key)
        .repartition(*keys)
    )
    repartitioned = repartition_for_sort(grouped, keys, n_rows)
    return latest_appearances(repartitioned, keys, ids).select(*team_rows.columns)


def _prune_in_chunks(team_rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Keep the latest five rows per team and ``_gap`` within each chunk of Arrow batches.

    Rows with a null ``_gap`` are always kept. Spark's window group limit sorts a task's entire
    input, which can be tens of millions of rows for compact files. Chunking keeps memory use
    constant regardless of input size.
    """
    sort_keys = [
        ("_group", "ascending"),
        ("match_date", "descending"),
        ("is_home", "ascending"),
    ]
    sort_keys += [(name, "descending") for name in ("opponent", *ids)]

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            team_codes, gap_codes = (
                chunk[name]
                .dictionary_encode("encode")
                .indices.to_numpy()
                .astype(np.int64)
                for name in ("team", "_gap")
            )
            group = (team_codes << 32) + gap_codes
            order = pc.sort_indices(
                chunk.append_column("_group", pa.array(group)), sort_keys
            )
            order = order.to_numpy()
            drop_mask = np.zeros(len(chunk), bool)
            drop_mask[order[FORM_SPAN:]] = (
                group[order[FORM_SPAN:]] == group[order[:-FORM_SPAN]]
            )
            yield chunk.filter(pc.or_(pa.array(~drop_mask), chunk["_gap"].is_null()))

    return team_rows.mapInArrow(prune_batches, team_rows.schema)


def current_form(
    team_rows: DataFrame,
    ids: Sequence[str] = ROW_ID,
    in_chunks: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each team's match count and ``recent_form``.

    Set ``in_chunks`` for compactly stored input, where a task reads too many rows to sort at once.
    Pass precomputed ``counts`` (``team``, ``n_matches``) to avoid an extra scan.
    """
    if counts is None:
        counts = team_rows.groupBy("team").agg(count("*").alias("n_matches"))
    if in_chunks:
        projected = team_rows.select(
            *ids, *_TEAM_DAY, "is_home", "opponent", *_MEASURES
        )
        team_rows = _prune_in_chunks(
            projected.withColumn("_gap", lit(0)), ids
        ).repartition("team")
    return counts.join(recent_form(team_rows, ids), "team")


def recent_form(team_rows: DataFrame, ids: Sequence[str] = ROW_ID) -> DataFrame:
    """Return each team's latest match and current form, as sums and result letters (``WDL?``)."""
    oldest_first = sort_array(
        collect_list(struct("recency", form_letter("points").alias("letter"))),
        asc=False,
    )
    return (
        latest_appearances(team_rows, ["team"], ids)
        .groupBy("team")
        .agg(
            F.max("match_date").alias("last_date"),
            min_by("opponent", "recency").alias("last_opponent"),
            *(
                F.sum(name).cast("double").alias(f"{name}_last{FORM_SPAN}")
                for name in _MEASURES
            ),
            array_join(oldest_first["letter"], "").alias("form_letters"),
        )
    )


def with_form_as_of(
    fixtures: DataFrame,
    team_rows: DataFrame,
    fixture_ids: Sequence[str] = ("fixture_id",),
    ids: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Add both sides' form and rest days to each fixture, using matches strictly before its date.

    A side with a missing team or invalid date gets nulls. Existing fixture columns, including the
    unparsed date, are unchanged.
    """
    parsed = fixtures.select(
        *fixture_ids,
        parse_match_date(fixtures).alias("match_date"),
        "home_team",
        "away_team",
    )
    sides = (
        to_sides(parsed)
        .select(*fixture_ids, "is_home", *_TEAM_DAY)
        .dropna(subset=_TEAM_DAY)
    )
    form = _form_as_of_days(sides.select(*_TEAM_DAY), team_rows, ids)
    paired = pair_sides(
        salted_join(sides, form, _TEAM_DAY, fixture_ids), fixture_ids, FORM_COLUMNS
    )
    return fixtures.join(paired, list(fixture_ids), "left")


def _form_as_of_days(
    team_days: DataFrame, team_rows: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Compute start-of-day form per team and date, using a union-based as-of join.

    Only the last five matches of each day, and the last five before the first requested day, can
    affect the result. Pruning to these first reduces shuffle size and bounds each team's timeline
    by the date range, regardless of its match count.
    """
    first_day = team_days.agg(F.min(unix_date("match_date"))).first()[0]
    day_bucket = greatest(unix_date("match_date") + 1, lit(first_day))
    played = latest_appearances(
        team_rows.withColumn("stretch", day_bucket), ["team", "stretch"], ids
    )
    timeline = (
        played.select(*_TEAM_DAY, "recency", *_MEASURES)
        .unionByName(team_days.distinct(), allowMissingColumns=True)
        .withColumn("is_played", col("recency").isNotNull())
        .repartition("team")
    )
    order_by = ["match_date", "is_played", desc("recency")]
    form_window = Window.partitionBy("team", "is_played").orderBy(*order_by)
    sums = rolling_sums(
        form_window.rowsBetween(1 - FORM_SPAN, 0), f"{{}}_last{FORM_SPAN}"
    )
    post_match_form = when(col("is_played"), struct("match_date", *sums))
    as_of_window = (
        Window.partitionBy("team")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumns(sums)
        .withColumn(
            "latest", last(post_match_form, ignorenulls=True).over(as_of_window)
        )
        .filter(~col("is_played"))
        .select(
            *_TEAM_DAY,
            *(f"latest.{name}" for name in sums),
            rest_days("latest.match_date").alias("rest_days"),
        )
    )
