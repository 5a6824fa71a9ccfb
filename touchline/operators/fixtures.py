"""Select fixtures to score from a season's match list."""

import datetime
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.dates import format_iso_date
from touchline.functions.results import is_unplayed
from touchline.operators.cleaning import listed_matches
from touchline.operators.layout import get_existing_columns
from touchline.operators.ordered import top_n_per_group, with_rank
from touchline.schema import MATCH_KEY, ODDS_COLUMNS, ROW_ID

# Assumes an 18-team league.
MATCHES_PER_ROUND = 9

_TOP_K_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class Selection:
    """Fixture selection criteria: exactly one of a round, a date range or unplayed matches."""

    round_no: int | None = None
    date_from: str | None = None
    date_to: str | None = None
    unplayed_only: bool = False
    per_round: int = MATCHES_PER_ROUND

    def __post_init__(self) -> None:
        mode_flags = [
            self.round_no is not None,
            self.date_from is not None,
            self.unplayed_only,
        ]
        if sum(mode_flags) != 1:
            raise ValueError(
                "choose exactly one of round_no, date_from and unplayed_only"
            )
        if self.round_no is not None and min(self.round_no, self.per_round) < 1:
            raise ValueError("round_no and per_round must be at least 1")
        if self.date_from is not None:
            _parse_date_bound("date_from", self.date_from)
            _parse_date_bound("date_to", self.date_to)


def build_fixtures(
    raw_df: DataFrame,
    selection: Selection,
    ids: Sequence[str] = ROW_ID,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the selected matches as fixtures, with the ``keep`` columns first."""
    matches = listed_matches(raw_df)
    if selection.round_no is not None:
        selected = select_round(matches, selection.round_no, selection.per_round, ids)
    elif selection.date_from is not None:
        selected = select_date_window(matches, selection.date_from, selection.date_to)
    else:
        selected = select_unplayed(matches)
    return project_fixtures(selected, keep)


def select_round(
    matches: DataFrame,
    round_no: int,
    per_round: int = MATCHES_PER_ROUND,
    ids: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Return the given round from each file, even if it is a partial final round.

    Season files have no round column, so a round is ``per_round`` consecutive matches by date.
    A postponed or duplicate match shifts later rounds; ``quality.round_integrity`` reports where.
    """
    group_keys = get_existing_columns(matches, ["file_name"])
    order_by = [*MATCH_KEY, *ids]
    end = round_no * per_round
    if end < int(matches.sparkSession.conf.get(_TOP_K_LIMIT_CONF)):
        ranked = top_n_per_group(
            matches, group_keys, order_by, end, position="position"
        )
    else:
        ranked = with_rank(matches, group_keys, order_by, ids, "position")
    return ranked.filter(col("position").between(end - per_round + 1, end)).drop(
        "position"
    )


def select_date_window(matches: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Return the matches between two ``yyyy-mm-dd`` dates, inclusive."""
    start = _parse_date_bound("date_from", date_from)
    end = _parse_date_bound("date_to", date_to)
    return matches.filter(col("match_date").between(start.isoformat(), end.isoformat()))


def select_unplayed(matches: DataFrame) -> DataFrame:
    """Return the matches without a result, or no rows if the result column is missing."""
    return matches.filter(is_unplayed() if "ftr" in matches.columns else lit(False))


def project_fixtures(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the columns known before kick-off: ISO date, teams and odds."""
    iso_date = format_iso_date("match_date").alias("match_date")
    return matches.select(*keep, iso_date, "home_team", "away_team", *ODDS_COLUMNS)


def _parse_date_bound(name: str, text: str | None) -> datetime.date:
    invalid_date_error = ValueError(
        f"{name} must be a real day written yyyy-mm-dd, not {text!r}"
    )
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        raise invalid_date_error
    try:
        return datetime.date.fromisoformat(text)
    except ValueError as error:
        raise invalid_date_error from error
