"""Score each row with its own model, such as the model for its league or season.

The models stay in a DataFrame. Join the rows to the output of ``flatten_models`` on the key that
selects the model, then call ``predict_with_row_model``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    when,
)

from touchline.functions.numbers import finite_or_null
from touchline.models.outcome_model import (
    SCORE_UNIT,
    with_predictions,
    with_summed_scores,
)
from touchline.schema import CLASSES

_PREFIX = "_model_"
_BUCKET_COLUMN = f"{_PREFIX}lane"


def flatten_models(model_table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Flatten each model into its name and temporary parameter columns for unscaled features.

    Evaluating the result raises an error if a model uses a feature that is not in ``features``.
    """
    param_exprs, unit = [], f"{SCORE_UNIT}D"
    class_positions = [
        f"int(array_position(classes, '{code}')) - 1" for code in CLASSES
    ]
    for name in features:
        term = f"get(filter(features, term -> term.feature = '{name}'), 0)"
        param_exprs.append(f"zeroifnull({term}.median) AS {_median(name)}")
        for index, pos in enumerate(class_positions):
            slope = f"get({term}.weights, {pos}) / {term}.deviation / {unit}"
            param_exprs.append(
                f"zeroifnull({slope}) AS {_slope_column_name(name, index)}"
            )
    for index, pos in enumerate(class_positions):
        unscale = f"(sum, term) -> sum - get(term.weights, {pos}) * term.mean / term.deviation"
        intercept = f"aggregate(features, get(intercepts, {pos}), {unscale}) / {unit}"
        param_exprs.append(
            f"coalesce({intercept}, double('-inf')) AS {_intercept_column_name(index)}"
        )
    missing = array_except("features.feature", lit(list(features)))
    error_msg = concat_ws(" ", "model_name", lit("needs the missing columns"), missing)
    name = when(size(missing) == 0, col("model_name")).otherwise(raise_error(error_msg))
    return model_table.select(name.alias("model_name"), *map(expr, param_exprs))


def predict_with_row_model(joined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Score each row with its joined model, replacing the parameter columns with predictions."""
    return with_predictions(_with_row_model_scores(joined_df, features))


def score_with_all_models(
    df: DataFrame, model_table: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with ``model_name`` and the ``SCORES`` columns.

    Rows are hashed into buckets and the models are replicated to every bucket, so neither side of
    the join has to be small.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_buckets = explode(sequence(lit(0), lit(n_buckets - 1)))
    models_df = flatten_models(model_table, features).withColumn(
        _BUCKET_COLUMN, all_buckets
    )
    bucketed_df = df.withColumn(
        _BUCKET_COLUMN, pmod(F.hash(*df.columns), lit(n_buckets))
    )
    return _with_row_model_scores(bucketed_df.join(models_df, _BUCKET_COLUMN), features)


def _with_row_model_scores(joined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    imputed_cols = {
        _imputed_column_name(name): coalesce(finite_or_null(name), _median(name))
        for name in features
    }

    def build_score(index: int) -> Column:
        terms = (
            f"{_imputed_column_name(name)} * {_slope_column_name(name, index)}"
            for name in features
        )
        return expr(" + ".join([*terms, _intercept_column_name(index)]))

    scored_df = with_summed_scores(
        joined_df.withColumns(imputed_cols), map(build_score, range(len(CLASSES)))
    )
    return scored_df.drop(
        *(name for name in scored_df.columns if name.startswith(_PREFIX))
    )


def _imputed_column_name(feature: str) -> str:
    return f"{_PREFIX}filled_{feature}"


def _median(feature: str) -> str:
    return f"{_PREFIX}median_{feature}"


def _slope_column_name(feature: str, class_index: int) -> str:
    return f"{_PREFIX}slope_{class_index}_{feature}"


def _intercept_column_name(class_index: int) -> str:
    return f"{_PREFIX}offset_{class_index}"
