"""Interpretable quality filters: two fixed rules plus a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from touchline.llm.decision_list import DecisionList, learn_decision_list
from touchline.llm.text_statistics import text_statistics

# Ratio features available to the rules, as (numerator, denominator) statistics.
_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def fit_quality_rules(examples: DataFrame, seed: int = 0) -> DecisionList:
    """Learn rules that predict label 0 from the bounded output of ``sample_labelled_examples``.

    Features are computed on the executors; only a few numbers per example reach the driver.
    """
    features_df = examples.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    features_df = features_df.withColumns(_features()).drop("statistics")
    train_pdf = features_df.toArrow().sort_by("doc_id").to_pandas()
    return learn_decision_list(
        train_pdf[list(_features())], train_pdf["label"] == 0, seed=seed
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Evaluate the fixed and learned rules against the full ``text`` of each row.

    Adds the following columns, replacing any with the same name:

    - ``statistics``: the struct returned by ``text_statistics``.
    - ``base_failed``: true if the text has fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of its words are in repeated trigrams.
    - ``rejected_by``: the first learned rule that matches.
    - ``kept``: true if neither the fixed nor the learned rules reject the row.

    Null or empty text has zero words. Duplicate rows get the same result.
    """
    stats_df = docs.withColumn("statistics", text_statistics("text"))
    n_words = col("statistics.n_words")
    n_repeated = col("statistics.n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    flagged_df = stats_df.withColumns(
        {"base_failed": base_failed, "rejected_by": rules.first_match(_features())}
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def _features() -> dict[str, Column]:
    statistics = col("statistics")
    ratios = {
        name: statistics[numerator] / greatest(statistics[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": statistics["n_words"].cast("double")}
