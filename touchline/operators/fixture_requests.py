"""Validate and serve fixture selection requests in batch.

A request has a ``request_id``, a ``file_name`` and the fields of a ``Selection``. Each file has two
date-ordered lists: all matches and unplayed matches. Every request resolves to a range of positions
in one of these lists, computed from daily counts alone. Validation therefore never joins to
individual matches, and serving joins each request only to the pages that its range covers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from touchline.functions.dates import parse_iso_date
from touchline.functions.numbers import sum_columns
from touchline.functions.results import is_unplayed
from touchline.operators.cleaning import listed_matches, parse_match_date
from touchline.operators.fixtures import MATCHES_PER_ROUND, project_fixtures
from touchline.operators.ordered import with_rank
from touchline.operators.skew import salted_join
from touchline.schema import MATCH_KEY, ODDS_COLUMNS, ROW_ID
from touchline.sources.scratch import materialize

_PAGE_SIZE = 18
_REQUEST_ID = ["request_id"]
_FIXTURE_LIST_KEYS = ["file_name", "unplayed_only"]


def validate_requests(requests: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return each request's ``status`` and the number of fixtures it selects.

    The status is the first applicable of ``selector_count``, ``file_not_found``, ``bad_round``,
    ``bad_window``, ``no_matches`` and ``ok``.
    """
    num_selected = when(col("status") == "ok", col("stop") - col("start")).otherwise(0)
    return _resolve_requests(requests, raw_df).select(
        "request_id", "status", num_selected.alias("n_selected")
    )


def serve_requests(requests: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return one fixture row per request and selected match. Rejected requests produce no rows."""
    valid_requests = materialize(_resolve_requests(requests, raw_df)).filter(
        col("status") == "ok"
    )
    unplayed_only_flags = when(is_unplayed(), lit([False, True])).otherwise(
        lit([False])
    )
    entries = listed_matches(raw_df).select(
        *ROW_ID,
        "file_name",
        *MATCH_KEY,
        *ODDS_COLUMNS,
        explode(unplayed_only_flags).alias("unplayed_only")
    )
    requested_entries = salted_join(
        entries,
        valid_requests.select(*_FIXTURE_LIST_KEYS).distinct(),
        _FIXTURE_LIST_KEYS,
        ROW_ID,
        "left_semi",
    )
    position = col("position")
    paged_entries = with_rank(
        requested_entries, _FIXTURE_LIST_KEYS, [*MATCH_KEY, *ROW_ID], ROW_ID, "position"
    ).withColumn("page", _page_number(position))
    pages = sequence(_page_number(col("start") + 1), _page_number(col("stop")))
    selected_matches = salted_join(
        valid_requests.withColumn("page", explode(pages)),
        paged_entries,
        [*_FIXTURE_LIST_KEYS, "page"],
        _REQUEST_ID,
    ).filter((position > col("start")) & (position <= col("stop")))
    return project_fixtures(selected_matches, keep=[*_REQUEST_ID, *ROW_ID])


def _page_number(position: Column) -> Column:
    return ceil(position / _PAGE_SIZE)


def _resolve_requests(requests: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Resolve each request's status and position range (``start`` exclusive, ``stop`` inclusive)."""
    requests_with_counts = salted_join(
        requests, _count_matches_by_file(raw_df), ["file_name"], _REQUEST_ID, "left"
    )
    round_no = col("round_no")
    first_day = col("first_day")
    last_day = col("last_day")
    has_round = round_no.isNotNull()
    has_date_range = col("date_from").isNotNull()
    round_end = round_no.cast("bigint") * MATCHES_PER_ROUND
    start = (
        when(has_round, round_end - MATCHES_PER_ROUND)
        .when(has_date_range, _count_listed_through(date_sub(first_day, 1)))
        .otherwise(0)
    )
    stop = (
        when(has_round, least(round_end, "n_listed"))
        .when(has_date_range, _count_listed_through(last_day))
        .otherwise(col("n_unplayed"))
    )
    selectors = (has_round, has_date_range, col("unplayed_only"))
    status = (
        when(
            sum_columns(selector.cast("int") for selector in selectors) != 1,
            "selector_count",
        )
        .when(col("days").isNull(), "file_not_found")
        .when(round_no < 1, "bad_round")
        .when(has_date_range & (first_day.isNull() | last_day.isNull()), "bad_window")
        .when(col("stop") > col("start"), "ok")
        .otherwise("no_matches")
    )
    date_bounds = {
        "first_day": parse_iso_date("date_from"),
        "last_day": parse_iso_date("date_to"),
    }
    return (
        requests_with_counts.withColumns(date_bounds)
        .withColumns({"start": start, "stop": stop})
        .select(
            "request_id", *_FIXTURE_LIST_KEYS, status.alias("status"), "start", "stop"
        )
    )


def _count_listed_through(last_day: Column) -> Column:
    daily_counts = F.filter("days", lambda entry: entry["day"] <= last_day)
    return aggregate(daily_counts["n"], lit(0).cast("bigint"), lambda acc, n: acc + n)


def _count_matches_by_file(raw_df: DataFrame) -> DataFrame:
    """Return each file's total listed and unplayed match counts, and its listed count per day."""
    has_teams = col("home_team").isNotNull() & col("away_team").isNotNull()
    is_listed = col("day").isNotNull()
    return (
        raw_df.groupBy(
            "file_name", when(has_teams, parse_match_date(raw_df)).alias("day")
        )
        .agg(count("*").alias("n"), count_if(is_unplayed()).alias("n_unplayed"))
        .groupBy("file_name")
        .agg(
            F.sum(when(is_listed, col("n")).otherwise(0)).alias("n_listed"),
            F.sum(when(is_listed, col("n_unplayed")).otherwise(0)).alias("n_unplayed"),
            collect_list(when(is_listed, struct("day", "n"))).alias("days"),
        )
    )
