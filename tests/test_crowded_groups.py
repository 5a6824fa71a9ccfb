"""Tests that sliced windows and salted joins match native Spark and split skewed keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    rank,
    row_number,
    spark_partition_id,
    unix_date,
)

from tests.comparing import assert_same_rows
from tests.running import override_conf
from touchline import settings
from touchline.operators import ordered
from touchline.operators.skew import SAMPLES_PER_SLICE, collect_sample, salted_join

pytestmark = pytest.mark.usefixtures("tiny_slices")

N_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share a hot key, a sixth have a null key, and half share a date."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS key",
        "date_add('2024-01-01', if(id % 4 < 2, 30, pmod(hash(id), 90))) AS day",
        "nullif(pmod(hash(id, 1), 7), 0) AS value",
        "element_at(array('a', 'B', 'é', 'Ａ', '𝐀', null), int(id % 13 % 6) + 1) AS name",
    )


@pytest.mark.parametrize("depth", [1, 50])
def test_trailing_window_matches_native_window(rows, depth):
    def build_columns(window):
        trailing_sum = F.sum("value").over(window.rowsBetween(-depth, -1))
        return {"recent": trailing_sum, "previous": lag("id", depth).over(window)}

    order = ["day", "name", "id"]
    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(
        ordered.with_trailing_window(
            rows, ["key"], order, ["id"], depth, build_columns
        ),
        expected_df,
    )


def test_skewed_group_is_split_across_window_partitions(rows):
    def build_row_number(window):
        return {"size": row_number().over(window)}

    sliced_df = ordered.with_trailing_window(
        rows, ["key"], ["day", "id"], ["id"], 5, build_row_number
    )
    assert sliced_df.agg(F.max("size")).first()[0] < N_ROWS / 15


@pytest.mark.parametrize(("keys", "order"), [([], ["name", "id"]), (["key"], ["day"])])
def test_rank_matches_native_window_with_and_without_ties(rows, keys, order):
    expected_rank = (
        rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    actual_df = ordered.with_rank(rows, keys, order, ["id"], "rank")
    assert_same_rows(actual_df, rows.withColumn("rank", expected_rank))


def test_running_sums_match_native_window(rows):
    expected_total = F.sum("value").over(Window.partitionBy("key").orderBy(desc("id")))
    actual_df = ordered.with_running_sums(
        rows, ["key"], [-col("id")], {"total": "value"}
    )
    assert_same_rows(actual_df, rows.withColumn("total", expected_total))


def test_prior_day_aggregates_match_native_window(rows):
    day_window = Window.partitionBy("key").orderBy(unix_date("day"))
    prior_days = day_window.rangeBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "total": F.sum("value").over(prior_days),
        "last": F.max("day").over(prior_days),
    }
    actual_df = ordered.with_prior_day_aggregates(
        rows, ["key"], "day", ["id"], sums={"total": "value"}, maxima={"last": "day"}
    )
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(rows, how):
    lookup_df = rows.filter("key = 'hot' OR key LIKE '1%'").groupBy("key").count()
    assert_same_rows(
        salted_join(rows, lookup_df, ["key"], ["id"], how),
        rows.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    with override_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = salted_join(rows, rows.select("key").distinct(), ["key"], ["id"])
        partition_sizes = (
            joined_df.groupBy(spark_partition_id().alias("task")).count().collect()
        )
    assert max(size for _, size in partition_sizes) < N_ROWS / 4


def test_sample_size_is_bounded(spark):
    sample = collect_sample(spark.range(200_000), ["id"], ["id"])
    assert len(sample) == SAMPLES_PER_SLICE * settings.get_max_slices(spark)
