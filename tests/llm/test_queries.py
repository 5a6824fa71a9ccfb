"""Tests for the built-in queries and the corpus pipeline, on sample and empty tables."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    extract_shingles,
    find_similar_pairs,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.running import parametrize_queries, run_selected_queries
from touchline.llm import queries, sql
from touchline.llm.vocabulary import get_tokenizer_path
from touchline.sources.scratch import materialize


@pytest.fixture(scope="module")
def corpus_dir(data_dir) -> str:
    """Return the directory of the smallest dataset with enough labels for training."""
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def corpus(corpus_dir) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def runs(request, spark, corpus_dir):
    return run_selected_queries(request, spark, corpus_dir)


@pytest.fixture
def result(runs, query, corpus) -> pd.DataFrame:
    """Return the query result, asserting that it has one row per document."""
    df = runs[query].result().to_pandas().set_index("doc_id").sort_index()
    assert df.index.equals(corpus.index)
    return df


@parametrize_queries(queries.jaccard_components)
def test_components_match_reference_sql(runs, corpus_dir, query):
    assert_same_rows(runs[query].result(), run_sql(sql.JACCARD_COMPONENTS, corpus_dir))


@parametrize_queries(queries.source_mix)
def test_each_source_gets_closest_achievable_total_to_target(result, corpus):
    assert result["size"].equals(corpus.text.map(split_words).map(len))
    sources = result.groupby("source").agg({"target": "first", "taken": "sum"})
    weights = np.resize([5, 2, 1], len(sources))
    assert sources.target.to_numpy() == approx(
        weights / weights.sum() * result["size"].sum()
    )
    for source, sizes in result.groupby("source")["size"]:
        target = round(sources.target[source])
        totals = {target - target % sizes.sum()}
        for size in sizes:
            totals |= {total + size for total in totals}
        assert abs(sources.taken[source] - target) == min(
            abs(total - target) for total in totals
        )


@parametrize_queries(queries.shuffled_shards)
def test_shards_are_balanced_and_preserve_text(result, corpus):
    assert result.text_crc32.equals(corpus.text.map(str.encode).map(zlib.crc32))
    assert sorted(result.groupby("shard").slot.nunique()) == [62] * 8 + [63] * 8


@parametrize_queries(queries.toxicity_scores)
def test_toxicity_accuracy_on_held_out_set(result, corpus):
    y_true = corpus.toxic[result.held_out].dropna()
    assert (result.predicted[y_true.index] == y_true).mean() >= 0.95


@parametrize_queries(queries.quality_scores)
def test_quality_accuracy_on_held_out_set(result, corpus):
    y_true = corpus.quality[result.held_out].dropna()
    assert (result.predicted[y_true.index] == y_true).mean() >= 0.97


@parametrize_queries(queries.quality_rule_verdicts)
def test_rules_keep_high_quality_and_drop_low_quality_documents(result, corpus):
    y_true = corpus.quality[~result.base_failed].dropna()
    assert (result.kept[y_true.index] == y_true).mean() >= 0.99
    assert not result.kept[result.base_failed].any()


@parametrize_queries(queries.bpe_round_trip)
def test_digests_match_reference_tokenizer(result, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for text, row in zip(corpus.text, result.itertuples(index=False), strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        assert row == (
            len(ids),
            *(hashlib.sha256(output).hexdigest() for output in outputs),
        )


@parametrize_queries(queries.token_counts)
def test_token_counts_match_reference_tokenizer(result, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = corpus.text.map(
        lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    )
    assert result.n_tokens.equals(expected)
    assert result.over_limit.equals(expected > 512)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, tmp_path, result, corpus, query, label
):
    flipped_labels = (
        corpus[label].where(~result.held_out, 1 - corpus[label]).dropna().astype(int)
    )
    flipped_labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    corpus.text.reset_index().to_parquet(tmp_path / "documents.parquet")
    rerun_result = query(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    assert rerun_result["score"].to_pylist() == result.score.tolist()


@pytest.fixture(scope="module")
def empty_runs(request, spark, data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), empty_dir / name
        )
    return run_selected_queries(request, spark, str(empty_dir))


@parametrize_queries(
    corpus_pipeline.run,
    queries.source_mix,
    queries.shuffled_shards,
    queries.quality_rule_verdicts,
    queries.token_counts,
)
def test_empty_input_returns_no_rows(empty_runs, query):
    assert len(empty_runs[query].result()) == 0


def test_each_pipeline_stage_processes_previous_stage_output(spark, corpus_dir, corpus):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        table.to_pylist()[4] | {"source": None},
    ]
    table = pa.concat_tables(
        [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
    )
    docs = with_conflicting_columns(spark.createDataFrame(table))
    outputs = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        outputs.append(docs.toArrow().sort_by("doc_id").to_pandas())
    non_toxic_df, high_quality_df, deduped_df, mixed_df, encoded_df = outputs
    assert [list(output.columns) for output in outputs[:-1]] == [columns] * 4

    def retention_rate(output_df: pd.DataFrame, condition: str) -> float:
        return corpus.query(condition).index.isin(output_df.doc_id).mean()

    assert (
        retention_rate(non_toxic_df, "toxic == 1")
        < 0.2
        < 0.98
        < retention_rate(non_toxic_df, "toxic == 0")
    )
    assert (
        retention_rate(high_quality_df, "quality == 0")
        < 0.05
        < 0.97
        < retention_rate(high_quality_df, "quality > toxic")
    )
    assert high_quality_df.doc_id.min() >= 0

    similar_pairs = find_similar_pairs(
        [extract_shingles(text, 5) for text in high_quality_df.text], 0.8
    )
    canonical_indices = sorted(
        set(
            find_connected_components(
                range(len(high_quality_df)), similar_pairs
            ).values()
        )
    )
    assert (
        deduped_df.doc_id.tolist() == high_quality_df.doc_id[canonical_indices].tolist()
    )

    word_counts = [
        df.text.map(split_words).map(len).sum() for df in (deduped_df, mixed_df)
    ]
    assert word_counts[1] == approx(word_counts[0], rel=0.002)
    assert set(mixed_df.doc_id) < set(deduped_df.doc_id)
    assert encoded_df.doc_id.equals(mixed_df.doc_id)
    assert encoded_df.ids.map(len).equals(4 * encoded_df.n_tokens)
