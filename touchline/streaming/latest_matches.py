"""Maintain each match's latest state from a feed with late, duplicate and corrected updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.dates import month_index
from touchline.operators.cleaning import listed_matches
from touchline.operators.updates import VERSION
from touchline.schema import GOAL_COLUMNS, MATCH_KEY, ODDS_COLUMNS
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.feeds import apply_changes, deduplicate_updates

_STATE_COLUMNS = ("withdrawn", *GOAL_COLUMNS, "ftr", *ODDS_COLUMNS)


def latest_update(columns: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate to a struct with the version and the given columns of the latest update.

    ``max`` is unaffected by arrival order or duplicates and keeps one state row per match, so the
    stream needs no watermark and never drops late updates.
    """
    update = struct(*VERSION, *columns)
    return F.max(update if among is None else when(among, update))


def start_latest_matches(
    updates: DataFrame, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each match's latest update and ``n_updates``, even if withdrawn."""
    latest = (
        deduplicate_updates(
            listed_matches(updates).select(*MATCH_KEY, *VERSION, *_STATE_COLUMNS)
        )
        .groupBy(*MATCH_KEY)
        .agg(
            latest_update(_STATE_COLUMNS).alias("latest"), count("*").alias("n_updates")
        )
        .select(*MATCH_KEY, "latest.*", "n_updates")
        .select(*MATCH_KEY, "update_id", "published_at", *_STATE_COLUMNS, "n_updates")
    )
    table = KeyedTable(updates.sparkSession, table_path, MATCH_KEY, month_index())
    return apply_changes(latest, table.upsert, table_path, interval)


def read_latest_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current snapshot of the latest matches table."""
    return KeyedTable(spark, table_path, MATCH_KEY).read()
