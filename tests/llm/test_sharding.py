"""Tests for the communication matrix and for shuffling rows into shards."""

import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_tuples
from touchline.llm import sharding
from touchline.llm.communication_matrix import (
    sample_multivariate_hypergeometric,
    matrix_row,
)
from touchline.llm.sharding import shard_rows


def build_communication_matrix(
    block_sizes: list[int], partition_sizes: list[int], seed: int
) -> np.ndarray:
    sizes = np.array(block_sizes), np.array(partition_sizes)
    return np.array(
        [matrix_row(block, *sizes, seed) for block in range(len(block_sizes))]
    )


@pytest.mark.parametrize("scale", [1, 10**8])
def test_separately_sampled_rows_sum_to_block_and_partition_sizes(scale):
    block_sizes, partition_sizes = (
        [scale * n for n in sizes] for sizes in ([70, 1, 9, 15, 5], [34, 33, 0, 33])
    )
    matrix = build_communication_matrix(block_sizes, partition_sizes, seed=1)
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        block_sizes,
        partition_sizes,
    )


def test_matrix_entry_follows_hypergeometric_distribution():
    counts = Counter(
        matrix_row(2, np.array([3, 3, 4]), np.array([5, 5]), n)[0] for n in range(3000)
    )
    for k in range(5):
        probability = math.comb(5, k) * math.comb(5, 4 - k) / math.comb(10, 4)
        assert counts[k] / 3000 == approx(probability, abs=0.03)


def test_large_population_samples_have_expected_mean_and_std():
    rng = np.random.default_rng(0)
    category_sizes = np.array([3 * 10**10, 10**10])
    samples = [
        sample_multivariate_hypergeometric(category_sizes, 10**5, rng)[0]
        for _ in range(500)
    ]
    assert np.mean(samples) == approx(75_000, abs=25)
    assert np.std(samples) == approx(math.sqrt(10**5 * 3 / 16), rel=0.1)


def test_skewed_partitions_produce_balanced_shuffled_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_BITS", 10)
    skewed_df = spark.range(0, 15_000, 1, 1).union(spark.range(15_000, 20_003, 1, 6))
    sharded_df = shard_rows(skewed_df, n_shards=4).toArrow().sort_by("slot").to_pandas()
    assert sorted(sharded_df.id) == list(range(20_003))
    for shard_id, shard in sharded_df.groupby("shard"):
        assert shard.slot.tolist() == list(range(5001 if shard_id < 3 else 5000))
        assert abs(np.corrcoef(shard.slot, shard.id)[0, 1]) < 0.05
        assert (shard.id.diff() > 0).mean() == approx(0.5, abs=0.02)
        assert np.bincount(shard.id // 2001) == approx(500, abs=80)


def test_sharding_preserves_edge_case_rows_and_is_deterministic_per_seed(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    duplicated_df = docs.union(docs).selectExpr("*", "'old' AS shard")
    sharded_df, same_seed_df, other_seed_df = (
        shard_rows(duplicated_df, 20, seed) for seed in (0, 0, 1)
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        duplicated_df, "doc_id", "text"
    )
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [
        (shard, 0) for shard in range(2 * len(EDGE_CASE_TEXTS))
    ]
    assignments = [
        collect_sorted_tuples(df, "shard", "doc_id")
        for df in (sharded_df, same_seed_df, other_seed_df)
    ]
    assert assignments[0] == assignments[1] != assignments[2]
