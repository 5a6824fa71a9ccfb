"""Summary statistics for matches: season coverage, class distribution and the effect of rest days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from touchline.functions.metrics import class_shares
from touchline.functions.results import is_labelled
from touchline.operators.form import to_sides
from touchline.schema import ODDS_COLUMNS

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def season_summary(matches: DataFrame) -> DataFrame:
    """Return counts and date ranges per season. ``is_test`` flags the latest labelled season."""
    is_home = col("is_home") == 1
    has_odds = expr(" AND ".join(f"{name} IS NOT NULL" for name in ODDS_COLUMNS))
    season_stats = (
        to_sides(matches)
        .groupBy("season")
        .agg(
            count_if(is_home).alias("n_matches"),
            count_if(is_home & is_labelled()).alias("n_labelled"),
            count_if(is_home & has_odds).alias("n_with_odds"),
            count_distinct("team").alias("n_teams"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )
    has_labels = col("n_labelled") > 0
    is_latest = col("season") == F.max("season").over(Window.partitionBy(has_labels))
    return season_stats.withColumn("is_test", has_labels & is_latest)


def approx_season_coverage(matches: DataFrame) -> DataFrame:
    """Estimate distinct team, pairing and match counts per season, plus an ``all`` total row.

    Builds HyperLogLog sketches per season in a single pass, then merges them for the total.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)

    sketches = {
        "n_teams": hll_union(build_sketch("home_team"), build_sketch("away_team")),
        "n_pairings": build_sketch("home_team", "away_team"),
        "n_matches": build_sketch("match_date", "home_team", "away_team"),
    }
    return (
        matches.groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            *(sketch.alias(name) for name, sketch in sketches.items()),
        )
        .withColumn("season", explode(array("season", lit("all"))))
        .groupBy("season")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketches
            ),
        )
    )


def class_distribution(
    labelled_matches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count and proportion of each observed result within each group."""
    counts = labelled_matches.groupBy(*group_cols, "ftr").agg(
        count("*").alias("n_matches")
    )
    total = F.sum("n_matches").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col("n_matches") / total)


def rest_effect(labelled_history: DataFrame) -> DataFrame:
    """Return the class distribution for each combination of home and away rest-day buckets."""

    def bucket_rest_days(side: str) -> Column:
        days = col(f"{side}_rest_days")
        bucket = when(days <= 3, "0-3").when(days <= 6, "4-6").when(days <= 13, "7-13")
        return bucket.otherwise("14+").alias(f"{side}_rest")

    return labelled_history.groupBy(
        bucket_rest_days("home"), bucket_rest_days("away")
    ).agg(count("*").alias("n_matches"), *class_shares("ftr", order=("H", "D", "A")))
