"""Tests for word splitting, text blocks, counters, ID filters and labelled example sampling."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_sorted_tuples
from touchline.llm import id_filter
from touchline.llm.counters import aggregate_counters
from touchline.llm.labels import Fold, sample_labelled_examples
from touchline.llm.text import Words, iter_block_slices, word_count
from touchline.sources.tables import create_small_dataframe


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é\n\t\0\x1c\xa0", max_size=40), min_size=2))
def test_words_match_regex_split_and_hash_consistently(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [split_words(text) for text in texts[1:]]
    flat_words = [word.encode() for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


def test_blocks_are_size_limited_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "d"])
    assert [texts[block].to_pylist() for block in iter_block_slices(texts, 4)] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "d"],
    ]


def test_word_count_handles_edge_case_texts(spark):
    counts_df = create_documents_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", word_count("text")
    )
    assert [n for _, n in sorted(counts_df.collect())] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_counters_sum_large_and_negative_values_across_tasks(spark):
    def update_counters(counters: np.ndarray, texts: pa.Array) -> None:
        counters[[0, 2048, 4999]] += len(texts) * np.array([-1, 128, 2**40])

    counters = aggregate_counters(
        create_documents_df(spark, EDGE_CASE_TEXTS).repartition(4),
        5000,
        update_counters,
    )
    n = len(EDGE_CASE_TEXTS)
    assert {index: counters[index] for index in np.flatnonzero(counters)} == {
        0: -n,
        2048: 128 * n,
        4999: 2**40 * n,
    }


def test_exclude_ids_is_exact_when_bitset_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "_SET_WORDS", 1)
    docs = with_conflicting_columns(
        create_small_dataframe(spark, zip([None, 7, *range(300)]), "doc_id int")
    )
    filtered_df = id_filter.exclude_ids(docs, spark.range(10, 1000).toDF("doc_id"))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        *zip(sorted([7, *range(10)])),
    ]


def test_fold_assignment_uses_crc32_of_id(spark):
    ids_df = create_small_dataframe(spark, zip([None, *range(-5, 50)]), "doc_id bigint")
    expected = [(n,) for n in range(-5, 50) if zlib.crc32(str(n).encode()) % 3 != 1]
    assert collect_sorted_tuples(ids_df.filter(~Fold(3, 1).holds())) == [
        (None,),
        *expected,
    ]


def test_examples_are_deduplicated_and_require_unambiguous_label(spark):
    docs = create_documents_df(spark, ["a", None, "c", "d", "e", "f"])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (9, 1),
        (None, 1),
    ]
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    examples = sample_labelled_examples(docs.union(docs), labels, "toxic")
    assert collect_sorted_tuples(examples) == [(0, "a", 1), (1, "", 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = create_documents_df(spark, ["text"] * 600)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    first, second = (
        collect_sorted_tuples(
            sample_labelled_examples(
                docs.repartition(n), labels, "quality", max_examples=25
            )
        )
        for n in (1, 5)
    )
    assert first == second
    assert len(first) == 25
