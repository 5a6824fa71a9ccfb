"""Tests for the train/test split strategies."""

from fractions import Fraction

import pytest

from tests.tables import collect_sorted_tuples
from touchline.operators import splits
from touchline.sources.tables import create_small_dataframe


@pytest.fixture
def results(spark):
    labels = "H" * 50 + "A" * 30 + "D" * 21
    return create_small_dataframe(spark, enumerate(labels), "row_id bigint, ftr string")


def test_last_season_split_assigns_null_seasons_to_train(spark):
    seasons_df = create_small_dataframe(
        spark, zip(["2023/2024", "2024/2025", None]), "season string"
    )
    split = splits.split_last_season(seasons_df)
    assert split.name == "season_last_as_test(2024/2025)"
    assert collect_sorted_tuples(split.rows) == [
        (None, False),
        ("2023/2024", False),
        ("2024/2025", True),
    ]


@pytest.mark.parametrize(("size", "n_train"), [(0, 0), (1, 0), (11, 8)])
def test_chronological_split_breaks_date_ties_by_row_id(spark, size, n_train):
    df = spark.range(size).selectExpr("id AS row_id", "date'2024-08-01' AS match_date")
    assert collect_sorted_tuples(
        splits.split_chronological(df).rows, "row_id", "is_test"
    ) == [(row_id, row_id >= n_train) for row_id in range(size)]


def test_chronological_split_uses_input_order_without_dates_or_row_ids(spark):
    assert collect_sorted_tuples(
        splits.split_chronological(spark.range(10)).test, "id"
    ) == [(8,), (9,)]


def test_stratified_quotas_use_largest_remainder_method():
    test_fraction = Fraction(1, 5)
    assert splits.stratified_quotas({"H": 50, "A": 30, "D": 21}, test_fraction) == {
        "H": 11,
        "A": 6,
        "D": 4,
    }
    assert splits.stratified_quotas({"H": 2, "D": 2, "A": 2}, test_fraction) == {
        "A": 1,
        "D": 1,
        "H": 0,
    }


def test_stratified_split_depends_on_seed_but_not_partitioning(results):
    test_rows = collect_sorted_tuples(splits.split_stratified(results).test)
    assert sorted(label for _, label, _ in test_rows) == list(
        "A" * 6 + "D" * 4 + "H" * 11
    )
    assert (
        collect_sorted_tuples(splits.split_stratified(results.repartition(7)).test)
        == test_rows
    )
    assert (
        collect_sorted_tuples(splits.split_stratified(results, seed=1).test)
        != test_rows
    )


def test_stratified_split_samples_by_content_without_row_ids(results):
    no_id_df = results.withColumnRenamed("row_id", "avgh")
    first_df, second_df = (
        splits.split_stratified(no_id_df.repartition(n)).test for n in (1, 4)
    )
    assert collect_sorted_tuples(first_df, "avgh") == collect_sorted_tuples(
        second_df, "avgh"
    )
