"""Maintain each team's latest form as results, corrections and withdrawals arrive.

A withdrawal can bring any older match back into a team's last five, so the state must include the
team's full history, which can be too large for one task. The history is therefore stored in tables
partitioned by month. Each micro-batch recomputes only the affected teams, from the partitions that
contain their most recent matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.dates import month_index
from touchline.operators.cleaning import listed_matches
from touchline.operators.form import current_form, recent_form, to_team_rows
from touchline.operators.sieve import without_keys
from touchline.operators.updates import (
    MATCH_STATE,
    SOURCE_ID,
    loaded_results,
    updated_results,
)
from touchline.schema import GOAL_COLUMNS, MATCH_KEY
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import ScratchTableManager, materialize
from touchline.sources.team_calendars import (
    TeamCalendars,
    match_count,
    months_for_form,
    near_form,
    team_partition,
    within_reach,
)
from touchline.streaming.feeds import apply_changes
from touchline.streaming.latest_matches import latest_update

_RESULT_COLUMNS = (*SOURCE_ID, *MATCH_KEY, *GOAL_COLUMNS, "ftr")
_LATEST_UPDATE_COLUMNS = ("update_id", "withdrawn", *MATCH_KEY, *GOAL_COLUMNS, "ftr")


def start_team_form(
    season_rows: DataFrame,
    updates: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the form table. ``season_rows`` is read only on the first run."""
    store = _FormStore(season_rows, store_path)
    latest_updates = (
        listed_matches(updates)
        .groupBy(*MATCH_KEY)
        .agg(latest_update(["withdrawn", *MATCH_STATE]).alias("latest"))
        .select(*MATCH_KEY, "latest.*")
    )
    return apply_changes(latest_updates, store.apply, store_path, interval)


def read_team_form(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current form of every team with at least one match."""
    return _get_form_table(spark, store_path).read().filter("n_matches > 0")


def _get_form_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/form", ["team"], team_partition())


def _count_team_matches(calendars: DataFrame) -> DataFrame:
    return calendars.select("team", match_count().alias("n_matches"))


class _FormStore:
    """State tables for the initial results, the latest updates that override them, and team form."""

    def __init__(self, season_rows: DataFrame, path: str):
        spark = season_rows.sparkSession
        self._loaded = KeyedTable(spark, f"{path}/loaded", SOURCE_ID, month_index())
        self._winners = KeyedTable(spark, f"{path}/updates", MATCH_KEY, month_index())
        self._calendars = TeamCalendars(spark, f"{path}/calendars")
        self._form = _get_form_table(spark, path)
        self._bench = ScratchTableManager()
        if not self._form.exists():
            initial_results = materialize(
                loaded_results(season_rows).select(*_RESULT_COLUMNS)
            )
            self._loaded.replace(initial_results)
            self._calendars.start(initial_results)
            team_rows = to_team_rows(initial_results)
            match_counts = _count_team_matches(self._calendars.read())
            self._form.replace(
                current_form(team_rows, SOURCE_ID, in_chunks=True, counts=match_counts)
            )

    def apply(self, changes: DataFrame) -> None:
        """Upsert the latest updates and recompute affected teams, reading each month at most once."""
        changes = self._winners.upsert(changes)
        unaffected_calendars = self._bench.replace(
            "untouched", self._calendars.untouched(changes)
        )
        months = set(self._winners.partitions_of(changes))
        lookback_months = set(months_for_form(unaffected_calendars)) - months
        # Read a few lookback months in the same scan. If there are many, recount first to prune them.
        if len(lookback_months) <= len(months):
            months = months | lookback_months
            lookback_months = set()
        results = self._bench.replace(
            "results", self._results(months, changes, unaffected_calendars)
        )
        calendars = self._calendars.recount(changes, results, unaffected_calendars)
        if lookback_months and (
            required_months := lookback_months.intersection(months_for_form(calendars))
        ):
            results = results.unionByName(
                self._results(required_months, changes, unaffected_calendars)
            )
        form = recent_form(near_form(to_team_rows(results), calendars), SOURCE_ID)
        # A team with no remaining matches gets a row of nulls, which overwrites its stale form.
        self._form.upsert(_count_team_matches(calendars).join(form, "team", "left"))

    def _results(
        self, months: set[int], changes: DataFrame, unaffected_calendars: DataFrame
    ) -> DataFrame:
        """Return current results for the given months, limited to rows the affected teams may need."""
        stored_rows = self._loaded.read(months).unionByName(
            self._winners.read(months).select(*_LATEST_UPDATE_COLUMNS),
            allowMissingColumns=True,
        )
        # The anti join takes several passes, so filter the months down to the relevant rows first.
        relevant_rows = self._bench.replace(
            "nearby", within_reach(stored_rows, changes, unaffected_calendars)
        )
        initial_results = relevant_rows.filter("source_table IS NOT NULL").select(
            *_RESULT_COLUMNS
        )
        latest_updates = relevant_rows.filter("source_table IS NULL").select(
            *_LATEST_UPDATE_COLUMNS
        )
        unchanged_results = without_keys(
            initial_results, latest_updates, MATCH_KEY, SOURCE_ID
        )
        return unchanged_results.unionByName(
            updated_results(latest_updates).select(*_RESULT_COLUMNS)
        )
