"""Fit and apply one model per league, holding out each league's latest season for testing."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    last,
    least,
    lit,
    max_by,
    when,
)

from touchline import settings
from touchline.models.joint_fit import Candidate, fit_candidates
from touchline.models.model_per_row import flatten_models, predict_with_row_model
from touchline.models.outcome_model import MODEL_SCHEMA, OutcomeModel, to_model_table
from touchline.models.preprocessing import fit_scalings_by_key
from touchline.models.small_fit import fit_small_logreg
from touchline.operators.cleaning import parse_match_date
from touchline.operators.feature_profile import value_counts
from touchline.operators.form import to_sides
from touchline.operators.skew import salted_join
from touchline.schema import CLASSES, ROW_ID
from touchline.sources.scratch import materialize

_LARGE_LEAGUE_BATCH_SIZE = 1000


def league_splits(labelled_df: DataFrame) -> DataFrame:
    """Return each league's ``test_season``, train and test row counts, and eligibility for fitting.

    ``is_fitted`` is true if all three results occur before the test season.
    """
    test_season = F.max("season")
    n_test = max_by("n", "season")
    first_seen = (
        F.min(when(array_contains("results", c), col("season"))) for c in CLASSES
    )
    is_trainable = least(
        *(coalesce(seen < test_season, lit(False)) for seen in first_seen)
    )
    return (
        labelled_df.where(col("league").isNotNull())
        .groupBy("league", "season")
        .agg(F.count("*").alias("n"), collect_set("ftr").alias("results"))
        .groupBy("league")
        .agg(
            test_season.alias("test_season"),
            (F.sum("n") - n_test).alias("n_train"),
            n_test.alias("n_test"),
            is_trainable.alias("is_fitted"),
        )
    )


def fit_per_league(
    train_df: DataFrame, leagues_df: DataFrame, features: Sequence[str], c: float = 1.0
) -> DataFrame:
    """Fit one model per league and return a model table with the league as ``model_name``.

    ``train_df`` must already be joined to ``leagues_df``. Leagues within the
    ``settings.get_max_task_rows`` limit are fitted in parallel, each within a single task. Larger
    leagues stay distributed and are fitted together in shared passes.
    """
    total_rows = leagues_df.agg(F.sum("n_train")).first()[0] or 0
    is_small = col("n_train") <= settings.get_max_task_rows(
        train_df.sparkSession, total_rows
    )

    def fit_small_league(key: tuple, league_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([fit_small_logreg(league_pdf, features, key[0], c)])

    small_leagues = (
        train_df.where(is_small).select("league", "ftr", *features).groupBy("league")
    )
    model_table = small_leagues.applyInPandas(fit_small_league, MODEL_SCHEMA)
    large_leagues = (
        leagues_df.where(~is_small).select("league").repartition(1).toLocalIterator()
    )
    for batch in batched(
        (row.league for row in large_leagues), _LARGE_LEAGUE_BATCH_SIZE
    ):
        batch_models = _fit_large_leagues(
            train_df.where(col("league").isin(*batch)), features, c
        )
        model_table = model_table.union(
            to_model_table(train_df.sparkSession, batch_models)
        )
    return model_table


def with_league_as_of(
    fixtures_df: DataFrame, matches_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Add the home team's latest ``league`` before each fixture's date, or null if it has none."""
    join_keys = ["home_team", "_day"]
    dated_df = fixtures_df.drop("league").withColumn(
        "_day", parse_match_date(fixtures_df)
    )
    history = to_sides(matches_df.dropna(subset="league")).groupBy("team", "match_date")
    history = history.agg(max_by("league", *ROW_ID)).toDF(*join_keys, "league")
    # Each team has at most two rows per day, so the date range bounds the window partition size.
    timeline_df = history.unionByName(
        dated_df.select(*join_keys).distinct(), allowMissingColumns=True
    )
    window = Window.partitionBy("home_team").orderBy("_day", asc_nulls_first("league"))
    leagues_df = timeline_df.withColumn(
        "latest", last("league", ignorenulls=True).over(window)
    )
    leagues_df = leagues_df.where("league IS NULL").select(
        *join_keys, col("latest").alias("league")
    )
    return salted_join(dated_df, leagues_df, join_keys, id_cols, "left").drop("_day")


def predict_by_league(
    df: DataFrame,
    model_table: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Score each row with its league's model, dropping rows with no matching model."""
    models_df = flatten_models(model_table, features).withColumnRenamed(
        "model_name", "league"
    )
    return predict_with_row_model(
        salted_join(df, models_df, ["league"], id_cols), features
    )


def _fit_large_leagues(
    train_df: DataFrame, features: Sequence[str], c: float
) -> list[OutcomeModel]:
    train_df = materialize(train_df.select("league", "ftr", *features))
    class_sizes = defaultdict(dict)
    for league, result, count in train_df.groupBy("league", "ftr").count().collect():
        class_sizes[league][result] = count
    scalings = fit_scalings_by_key(
        value_counts(train_df, features, ["league"]), "league", features
    )
    candidates = [
        Candidate(league, sizes, scalings.get(league, []), c, groups={league})
        for league, sizes in class_sizes.items()
    ]
    return fit_candidates(train_df, candidates, group="league")
