"""Score open fixtures as new odds arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.dates import format_iso_date
from touchline.models.outcome_model import load_model
from touchline.operators.cleaning import listed_matches
from touchline.schema import MATCH_KEY, PREDICTION_COLUMNS
from touchline.streaming.feeds import append_to_table, deduplicate_updates


def start_predictions(
    updates: DataFrame,
    model_path: str,
    table_path: str,
    model_name: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a prediction to a Parquet table for every update of a match that is still open.

    Updates are deduplicated by ``update_id``, regardless of how late a duplicate arrives.
    """
    model = load_model(updates.sparkSession, model_path, model_name)
    is_open = ~col("withdrawn") & col("ftr").isNull()
    quotes = deduplicate_updates(listed_matches(updates.filter(is_open)))
    predictions = (
        model.predict(quotes)
        .withColumn("match_date", format_iso_date("match_date"))
        .select("update_id", "published_at", *MATCH_KEY, *PREDICTION_COLUMNS)
    )
    return append_to_table(predictions, table_path, interval)
