"""Monitor a model's weekly accuracy and log loss as match results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    trunc,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.metrics import is_correct, match_log_loss, fraction_where
from touchline.functions.results import is_labelled
from touchline.models.outcome_model import OutcomeModel, load_model
from touchline.operators.cleaning import listed_matches
from touchline.schema import MATCH_KEY, ODDS_COLUMNS
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.feeds import apply_changes
from touchline.streaming.latest_matches import latest_update

_SECONDS_PER_DAY = 86_400


def start_model_monitor(
    updates: DataFrame,
    model_path: str,
    store_path: str,
    model_name: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a table of weekly metrics for an odds model.

    Each result is paired with the latest odds published before its match day began in UTC. A
    correction overwrites the match's evaluation, and only the weeks affected by a batch are read.
    """
    spark = updates.sparkSession
    model = load_model(spark, model_path, model_name)
    evaluations_table = KeyedTable(
        spark, f"{store_path}/matches", MATCH_KEY, unix_date("week_start")
    )
    metrics_table = _get_weekly_metrics_table(spark, store_path)

    def update_metrics(batch_df: DataFrame) -> None:
        affected_partitions = evaluations_table.partitions_of(
            evaluations_table.upsert(batch_df)
        )
        metrics_table.upsert(
            _aggregate_weekly_metrics(evaluations_table.read(affected_partitions))
        )

    return apply_changes(
        _evaluate_matches(updates, model), update_metrics, store_path, interval
    )


def read_model_monitor(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the metrics for every week with a settled match. ``week_start`` is a Monday."""
    return (
        _get_weekly_metrics_table(spark, store_path).read().filter(col("n_settled") > 0)
    )


def _get_weekly_metrics_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/weeks", ["week_start"])


def _evaluate_matches(updates: DataFrame, model: OutcomeModel) -> DataFrame:
    """Flag settled matches and compute correctness and log loss for those with pre-match odds."""
    day_published = floor(unix_seconds("published_at") / _SECONDS_PER_DAY)
    is_prematch_quote = (
        ~col("withdrawn")
        & col("ftr").isNull()
        & (day_published < unix_date("match_date"))
    )
    matches = (
        listed_matches(updates)
        .groupBy(*MATCH_KEY)
        .agg(
            latest_update(["withdrawn", "ftr"]).alias("latest"),
            latest_update(ODDS_COLUMNS, among=is_prematch_quote).alias("quote"),
        )
        .select(
            *MATCH_KEY,
            *(f"quote.{name}" for name in ODDS_COLUMNS),
            col("quote").isNotNull().alias("has_quote"),
            col("latest.ftr").alias("true_ftr"),
            (~col("latest.withdrawn") & is_labelled("latest.ftr")).alias("is_settled"),
        )
    )
    is_scored = col("is_settled") & col("has_quote")
    return model.predict(matches).select(
        *MATCH_KEY,
        trunc("match_date", "week").alias("week_start"),
        "is_settled",
        when(is_scored, is_correct()).alias("is_correct"),
        when(is_scored, match_log_loss()).alias("loss"),
    )


def _aggregate_weekly_metrics(evaluations: DataFrame) -> DataFrame:
    return evaluations.groupBy("week_start").agg(
        count_if("is_settled").alias("n_settled"),
        count("loss").alias("n_scored"),
        fraction_where(col("is_correct")).alias("accuracy"),
        avg("loss").alias("log_loss"),
    )
