"""Display formatting for fixture predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from touchline.operators.layout import get_existing_columns
from touchline.schema import MATCH_KEY

# Columns that identify a fixture. Those present in the input are copied to its prediction.
FIXTURE_NUMBERS = ("fixture_id", "request_id", "row_id")
FIXTURE_IDS = (*FIXTURE_NUMBERS, "file_name")
FIXTURE_LABELS = (*FIXTURE_IDS, "match_date", "season", "home_team", "away_team")

_PROBABILITY_DISPLAY_ORDER = ("pred_proba_h", "pred_proba_d", "pred_proba_a")


def preview(predictions: DataFrame) -> DataFrame:
    """Select the display columns, with the probabilities in H, D, A order."""
    id_columns = get_existing_columns(predictions, [*FIXTURE_IDS, *MATCH_KEY])
    return predictions.select(
        *id_columns,
        "pred_ftr",
        *_PROBABILITY_DISPLAY_ORDER,
        "pred_confidence",
        "pred_margin",
    )


def top_home_wins(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` likeliest home wins, ranked as ``place``. Fixture ids break ties."""
    preview_df = preview(predictions)
    neg_home_proba = -col("pred_proba_h")
    return (
        preview_df.orderBy(neg_home_proba, *preview_df.columns)
        .limit(k)
        .agg(
            sort_array(collect_list(struct(neg_home_proba, *preview_df.columns))).alias(
                "ranking"
            )
        )
        .select(posexplode("ranking").alias("index", "entry"))
        .select(
            (col("index") + 1).alias("place"),
            *(f"entry.{name}" for name in preview_df.columns),
        )
    )
