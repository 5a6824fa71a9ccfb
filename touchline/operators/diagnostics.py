"""Diagnostic reports on scored matches, for deciding when to trust and act on a prediction.

Each report aggregates to a fixed-size table, regardless of the number of matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchline.functions.metrics import is_correct, match_log_loss, fraction_where
from touchline.functions.numbers import sum_columns
from touchline.functions.probabilities import (
    explode_one_vs_rest,
    pred_confidence,
    pred_margin,
)
from touchline.schema import CLASSES, ODDS_COLUMNS, ODDS_BY_CLASS, PROBABILITY_BY_CLASS
from touchline.sources.tables import create_small_dataframe

_MARGIN_STEP_PCT = 5
_PERMILLE = 1000


def calibration_table(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean probability, observed frequency and Brier score per class and probability bin."""
    proba = col("proba")
    outcome = col("is_positive").cast("double")
    bin_index = least(floor(proba * num_bins), lit(num_bins - 1)).cast("int")
    return (
        scored_df.select(explode_one_vs_rest())
        .groupBy("class_name", bin_index.alias("bin_no"))
        .agg(
            count("*").alias("n_matches"),
            avg(proba).alias("mean_proba"),
            avg(outcome).alias("observed_share"),
            avg((proba - outcome) * (proba - outcome)).alias("brier"),
        )
    )


def accuracy_by_margin(scored_df: DataFrame) -> DataFrame:
    """Compute coverage and accuracy at minimum prediction margins from 0% to 95%, in 5% steps."""
    num_steps = 100 // _MARGIN_STEP_PCT
    histogram = scored_df.groupBy(
        _threshold_index(pred_margin(), num_steps).alias("reached")
    ).agg(
        count("*").alias("n"),
        count_if(is_correct()).alias("n_correct"),
        F.sum(pred_confidence()).alias("confidence"),
    )

    def sum_at_or_above(name: str) -> Column:
        return F.sum(when(col("reached") >= col("step"), col(name)))

    return (
        _append_null_row(histogram)
        .withColumn("step", explode(sequence(lit(0), lit(num_steps - 1))))
        .groupBy("step")
        .agg(
            (col("step") * _MARGIN_STEP_PCT).alias("min_margin_pct"),
            zeroifnull(sum_at_or_above("n")).alias("n_matches"),
            (zeroifnull(sum_at_or_above("n")) / F.sum("n")).alias("coverage"),
            (sum_at_or_above("n_correct") / sum_at_or_above("n")).alias("accuracy"),
            (sum_at_or_above("confidence") / sum_at_or_above("n")).alias(
                "mean_confidence"
            ),
        )
        .drop("step")
    )


def threshold_curves(scored_df: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall curves per class, at thresholds 0 to 999 per mille."""
    join_keys = ["class_name", "threshold_permille"]
    histogram = (
        scored_df.select(explode_one_vs_rest())
        .groupBy(
            "class_name",
            _threshold_index(col("proba"), _PERMILLE).alias("threshold_permille"),
        )
        .agg(
            count_if("is_positive").alias("pos"),
            count_if(~col("is_positive")).alias("neg"),
        )
    )
    grid = scored_df.sparkSession.range(_PERMILLE, numPartitions=1).select(
        explode(lit(list(CLASSES))).alias("class_name"),
        col("id").cast("int").alias("threshold_permille"),
    )
    class_window = Window.partitionBy("class_name")
    cumulative_window = class_window.orderBy(desc("threshold_permille"))
    true_positives = F.sum("pos").over(cumulative_window)
    false_positives = F.sum("neg").over(cumulative_window)
    return (
        grid.join(histogram, join_keys, "left")
        .fillna(0)
        .select(
            *join_keys,
            true_positives.alias("n_true_positive"),
            false_positives.alias("n_false_positive"),
            try_divide(true_positives, F.sum("pos").over(class_window)).alias(
                "recall_score"
            ),
            try_divide(false_positives, F.sum("neg").over(class_window)).alias(
                "false_positive_rate"
            ),
            try_divide(true_positives, true_positives + false_positives).alias(
                "precision_score"
            ),
        )
    )


def value_bet_returns(scored_df: DataFrame) -> DataFrame:
    """Compute the payout of a unit stake on every outcome rated more likely than its odds imply.

    Returns one row per outcome plus an ``all`` total. ``scored_df`` must include the odds columns.
    """

    def aggregate_bets(code: str) -> Column:
        odds = col(ODDS_BY_CLASS[code])
        is_bet = (odds > 1) & (odds * col(PROBABILITY_BY_CLASS[code]) > 1)
        is_won = is_bet & (col("true_ftr") == code)
        payout = zeroifnull(F.sum(when(is_won, odds)))
        return struct(lit(code), count_if(is_bet), count_if(is_won), payout)

    return (
        scored_df.agg(array(*map(aggregate_bets, CLASSES)).alias("outcomes"))
        .select(inline("outcomes").alias("outcome", "n_bets", "n_won", "paid"))
        .withColumn("outcome", explode(array("outcome", lit("all"))))
        .groupBy("outcome")
        .agg(*(F.sum(name).alias(name) for name in ("n_bets", "n_won", "paid")))
        .withColumn("paid_per_bet", try_divide("paid", "n_bets"))
    )


def market_baseline(scored_df: DataFrame) -> DataFrame:
    """Compare the model with the market-implied probabilities for each season.

    Only matches with all three odds above 1 are included. The market's prediction is the outcome
    with the lowest odds.
    """
    overround = sum_columns(1 / col(name) for name in ODDS_COLUMNS)
    min_odds = least(*ODDS_COLUMNS)
    market_predictions = {
        PROBABILITY_BY_CLASS[code]: 1 / col(name) / overround
        for code, name in ODDS_BY_CLASS.items()
    }
    market_predictions["pred_ftr"] = coalesce(
        *(when(col(name) == min_odds, code) for code, name in ODDS_BY_CLASS.items())
    )
    return (
        scored_df.filter(" AND ".join(f"{name} > 1" for name in ODDS_COLUMNS))
        .withColumns({"model_is_correct": is_correct(), "model_loss": match_log_loss()})
        .withColumns(market_predictions)
        .groupBy("season")
        .agg(
            count("*").alias("n_matches"),
            avg(overround).alias("mean_overround"),
            fraction_where(is_correct()).alias("market_accuracy"),
            avg(match_log_loss()).alias("market_log_loss"),
            fraction_where(col("model_is_correct")).alias("model_accuracy"),
            avg("model_loss").alias("model_log_loss"),
        )
    )


def _threshold_index(value: Column, num_steps: int) -> Column:
    """Return the largest k below ``num_steps`` such that ``value >= k / num_steps``.

    Flooring ``value * num_steps`` could cross a threshold due to floating-point rounding, so the
    value is compared with the nearest threshold instead.
    """
    nearest = rint(value * num_steps).cast("int")
    return least(
        nearest - (value < nearest / num_steps).cast("int"), lit(num_steps - 1)
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a report still produces its rows for empty input."""
    null_row_df = create_small_dataframe(
        df.sparkSession, [[None] * len(df.columns)], df.schema.simpleString()
    )
    return df.union(null_row_df)
