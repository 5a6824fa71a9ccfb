"""Tests for subset-sum document selection and source mixing."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tests.running import override_conf
from tests.tables import collect_sorted_tuples
from touchline.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from touchline.llm.subset_sum import select_counts_for_budget, find_nearest_subset_sum
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_small_dataframe

SCHEMA = "doc_id bigint, source string, n_words int"


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_subset_sum_finds_nearest_total(counts_by_length, budget):
    lengths = np.array(list(counts_by_length), int)
    counts = np.array(list(counts_by_length.values()), int)
    totals = [
        lengths @ np.array(choice, int) for choice in product(*map(range, counts + 1))
    ]
    selected_counts = find_nearest_subset_sum(
        lengths, counts, budget, np.random.default_rng(0)
    )
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5000, 7)
    counts = 10**12 // lengths**2 + 10**6
    budget = 10**12 + 1
    selected_counts = select_counts_for_budget(
        lengths, counts, budget, np.random.default_rng(0)
    )
    assert selected_counts @ lengths == budget
    np.testing.assert_allclose(
        selected_counts / counts, budget / (counts @ lengths), rtol=1e-3
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "～", "", "😀", "Z", "b", "é"]
    weights = assign_cyclic_weights(
        create_small_dataframe(spark, zip(sources), "source string"), (5, 2, 1)
    )
    assert dict(weights.collect()) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "é": 5,
        "～": 2,
        "😀": 1,
        None: 5,
    }


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 10,000, 2,000, 100, 50 and 0 words. One has many equal-length documents."""
    rng = random.Random(1)
    sizes_by_source = {
        "big": [10] * 500 + [*range(1, 100), 50],
        None: [*range(1, 62), 109],
    }
    sizes_by_source |= {"small": [30, 70], "unweighted": [50], "void": [0, None]}
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rng.shuffle(rows)
    rows_with_ids = [
        (index // 2 if index else None, *row) for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows_with_ids, SCHEMA)
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("big", 2.0), (None, 1.0), ("small", 5.0), ("void", 1.0), ("absent", 9.0)]
    return create_small_dataframe(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def plan(docs, weights):
    return materialize(plan_mix(docs, weights, "n_words"))


def test_capped_targets_are_redistributed_and_met_exactly(plan):
    totals_df = plan.selectExpr(
        "document.source", "source_size", "target", "size * copies AS taken"
    )
    assert collect_sorted_tuples(
        totals_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 2000, 3950, 3950),
        ("big", 10_000, 7900, 7900),
        ("small", 100, 300, 300),
        ("unweighted", 50, 0, 0),
        ("void", 0, 0, 0),
    ]


def test_documents_are_sampled_evenly_within_each_source(plan):
    assert set(
        collect_sorted_tuples(plan.filter("size > 0"), "document.source", "copies")
    ) == {
        (None, 1),
        (None, 2),
        ("big", 0),
        ("big", 1),
        ("small", 3),
        ("unweighted", 0),
    }


def test_mix_replicates_rows_and_depends_on_seed_not_partitioning(
    spark, docs, weights, plan
):
    mixed_df = apply_mix_plan(plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        row.document for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(mixed_df.collect()) == expected
    for seed in (0, 1):
        with override_conf(spark, {"spark.sql.shuffle.partitions": 3}):
            rerun_df = apply_mix_plan(
                plan_mix(docs.repartition(3), weights, "n_words", seed=seed)
            )
        assert (Counter(rerun_df.collect()) == expected) == (seed == 0)
