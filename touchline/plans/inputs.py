"""Loaders for the tables in a data directory and the derived views shared across queries.

- ``season_rows``: raw rows from downloaded season files, split into columns.
- ``season_files``: an archive of season CSV files, one row per file.
- ``match_updates``: late-arriving results, corrections, odds and withdrawals.
- ``upcoming_matches``: fixture lists submitted for scoring.
- ``fixture_requests``: parameters for multiple runs of the fixture job.
- ``saved_models``: previously trained outcome models.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import is_labelled
from touchline.models.outcome_model import OutcomeModel, load_model, read_model_table
from touchline.operators.cleaning import clean_matches
from touchline.operators.form import to_team_rows
from touchline.operators.history import build_history, latest_season_history
from touchline.schema import ALL_FEATURES, GOAL_COLUMNS, MATCH_KEY, ODDS_COLUMNS, ROW_ID
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table

# Saved models used by the queries: one trained on odds only, the other on form, rest and odds.
ODDS_MODEL, FULL_MODEL = "odds_only", "form_odds"

# Non-feature columns required for splitting and training.
MODEL_INPUT_COLUMNS = ("row_id", "match_date", "season", "ftr")


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a raw table from the data directory."""
    return read_table(spark, get_table_path(data_dir, table_name), table_name)


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the season rows."""
    return clean_matches(load_table(spark, data_dir, "season_rows"))


def load_labelled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned matches whose result is H, D or A."""
    return load_matches(spark, data_dir).filter(is_labelled())


def load_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned matches as one row per team per match."""
    return to_team_rows(load_matches(spark, data_dir))


def load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled matches with form and rest features for both teams."""
    return build_history(load_matches(spark, data_dir), only=is_labelled())


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the model inputs from the labelled history for reuse across multiple passes."""
    return materialize(
        load_labelled_history(spark, data_dir).select(
            *MODEL_INPUT_COLUMNS, *ALL_FEATURES
        )
    )


def load_holdout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest season of the labelled history."""
    matches = load_matches(spark, data_dir).select(
        *ROW_ID, *MATCH_KEY, "season", *GOAL_COLUMNS, "ftr", *ODDS_COLUMNS
    )
    return latest_season_history(matches, only=is_labelled())


def load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> OutcomeModel:
    """Load a saved model by name."""
    return load_model(spark, get_table_path(data_dir, "saved_models"), model_name)


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of all saved models."""
    return read_model_table(spark, get_table_path(data_dir, "saved_models"))
