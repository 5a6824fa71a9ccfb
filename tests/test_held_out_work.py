"""Tests that held-out season processing scales by task count rather than task size."""

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, row_number

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.measuring import capture_stage_metrics
from tests.running import override_conf
from tests.tables import match, season_rows, collect_sorted_tuples
from touchline import settings
from touchline.functions.results import is_labelled
from touchline.operators.auc import class_auc
from touchline.operators.cleaning import clean_matches
from touchline.operators.history import build_history, latest_season_history
from touchline.operators.ordered import with_running_sums, with_trailing_window
from touchline.plans import sql

ROWS_PER_SORT = 400
SMALL_TASK_CONF = {
    "spark.touchline.rowsPerSort": ROWS_PER_SORT,
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 8,
}
MEDIUM_TASK_CONF = {
    settings.ROWS_PER_SORT: 2500,
    settings.MIN_SLICE_ROWS: 320,
    "spark.sql.shuffle.partitions": 1,
}


@pytest.fixture(scope="module")
def stored_by_date(spark, data_dir, tmp_path_factory) -> str:
    """Write synthetic rounds for 100 clubs in date order, so rows are not clustered by club."""
    dates = [f"{day}/9/23" for day in range(1, 11)] + ["1/9/24", "2/9/24"]
    matches = [
        match(
            date,
            f"Ash {n}",
            f"Elm {(n + round_idx) % 50}",
            *score,
            odds=(2 + n / 50, 3.5, 4.0),
        )
        for round_idx, date in enumerate(dates)
        for n in range(50)
        for score in [
            [(2, 0, "H"), (1, 1, "D"), (0, 1, "A")][n * (round_idx + 1) % 7 % 3]
        ]
    ]
    input_dir = tmp_path_factory.mktemp("by_date")
    season_rows(spark, matches).coalesce(1).write.parquet(
        f"{input_dir}/season_rows.parquet"
    )
    shutil.copy(f"{data_dir}/saved_models.parquet", input_dir)
    return str(input_dir)


def test_trailing_window_splits_skewed_key_across_more_partitions(spark, tiny_slices):
    def build_columns(window):
        return {"previous": lag("id").over(window), "size": row_number().over(window)}

    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id % 100) AS key")
    expected_df = df.withColumns(build_columns(Window.partitionBy("key").orderBy("id")))
    with override_conf(spark, SMALL_TASK_CONF):
        sliced_df = with_trailing_window(
            df, ["key"], ["id"], ["id"], 1, build_columns, n_rows=3000
        )
        assert sliced_df.rdd.getNumPartitions() == 8
        assert sliced_df.agg(F.max("size")).first()[0] < ROWS_PER_SORT
        assert_same_rows(sliced_df.drop("size"), expected_df.drop("size"))


def test_sort_task_count_stops_growing_at_shuffle_bypass_threshold(spark):
    with override_conf(spark, SMALL_TASK_CONF):
        assert [
            settings.get_num_sort_tasks(spark, n) for n in (0, 400, 401, 10**9)
        ] == [1, 1, 2, 200]
    with override_conf(spark, {"spark.sql.shuffle.partitions": 500}):
        assert settings.get_num_sort_tasks(spark, 10**9) == 500


@pytest.mark.parametrize("rows", [[], [match("1/9/24", "Ash", "Elm", 1, 0, "void")]])
def test_holdout_is_empty_without_labelled_matches(spark, rows):
    matches_df = clean_matches(season_rows(spark, rows))
    assert latest_season_history(matches_df, only=is_labelled()).collect() == []


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_each_partition_emits_only_its_latest_season(spark, n_tasks):
    # The synthetic file names parse as 300 seasons. The latest has no valid result.
    rows = [
        match(
            f"{n % 25 + 1}/9/{2000 + n // 25}",
            "Ash",
            "Elm",
            n % 4,
            0,
            code,
            file=f"{stem}.csv",
        )
        for n in range(600)
        for stem in [1000 + n * 7 % 300]
        for code in ["void" if stem == 1299 else "H"]
    ]
    matches_df = clean_matches(season_rows(spark, rows).coalesce(n_tasks))
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        with capture_stage_metrics(spark) as stage_metrics:
            holdout = latest_season_history(matches_df, only=is_labelled()).toArrow()
    assert len(holdout) == 2
    assert_same_rows(holdout, build_history(matches_df).where("file_name = '1298.csv'"))
    assert stage_metrics.largest_shuffle < 100


@pytest.mark.parametrize("n_groups", [3, 1000])
def test_running_sums_respect_per_task_row_limit(spark, n_groups):
    df = spark.range(12_000).selectExpr(
        "id", f"id % {n_groups} AS key", "id % 7 AS value"
    )
    expected_df = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    with override_conf(spark, MEDIUM_TASK_CONF), capture_stage_metrics(
        spark
    ) as stage_metrics:
        actual = with_running_sums(
            df, ["key"], ["id"], {"total": "value"}, 12_000
        ).toArrow()
    assert_same_rows(actual, expected_df)
    assert 0 < stage_metrics.largest_share <= MEDIUM_TASK_CONF[settings.ROWS_PER_SORT]


def test_auc_aggregates_skewed_scores_before_shuffle(spark):
    scored_df = spark.range(6000).selectExpr(
        "array('A', 'D', 'H')[int(id % 7 % 3)] AS true_ftr",
        "if(id % 10 = 0, id / 12000, 0.25D) AS pred_proba_a",
        "if(id % 2 = 0, 0.0D, -0.0D) AS pred_proba_d",
        "if(id % 10 = 1, id % 300 / 300, 0.75D) AS pred_proba_h",
    )
    with override_conf(spark, MEDIUM_TASK_CONF), capture_stage_metrics(
        spark
    ) as stage_metrics:
        auc_rows = collect_sorted_tuples(
            class_auc(scored_df), "class_name", "roc_auc", "average_precision"
        )
    scored_pdf = scored_df.toPandas()
    assert [code for code, *_ in auc_rows] == list("ADH")
    for code, *metrics in auc_rows:
        is_positive = scored_pdf.true_ftr == code
        scores = scored_pdf[f"pred_proba_{code.lower()}"]
        assert metrics == pytest.approx(
            brute_force.compute_roc_auc_and_ap(is_positive.values, scores.values)
        )
    assert stage_metrics.largest_shuffle <= MEDIUM_TASK_CONF[settings.ROWS_PER_SORT]
