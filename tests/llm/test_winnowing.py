"""Tests for winnowing: parity with a reference implementation and detection guarantees."""

import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_tuples
from touchline.llm.winnowing import (
    CHARACTER,
    Winnowing,
    jaccard_similarity,
    find_shared_ngrams,
)
from touchline.sources.tables import create_small_dataframe


def gram_hash(tokens: list[str]) -> int:
    hash_value = 0
    for token in tokens:
        rotated = (hash_value << 1 | hash_value >> 63) % 2**64
        hash_value = rotated ^ xxhash.xxh64_intdigest(token.encode(), seed=42)
    return hash_value - (hash_value >> 63 << 64)


def winnow(text: str | None, settings: Winnowing) -> list[tuple[int, int]]:
    tokens = re.findall(settings.token, text or "")
    if not tokens:
        return []
    starts = range(max(len(tokens) - settings.gram + 1, 1))
    hashes = [gram_hash(tokens[start : start + settings.gram]) for start in starts]
    windows = (
        starts[i : i + settings.window]
        for i in range(max(len(starts) - settings.window + 1, 1))
    )
    selected_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


@pytest.mark.parametrize(
    "settings", [Winnowing(), Winnowing(1, 1), Winnowing(8, 30, CHARACTER)]
)
def test_fingerprints_match_reference(spark, settings):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n, vocabulary=3) for n in range(60)),
        generate_text(rng, 20_000),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts)).selectExpr(
        "*", "0 AS fingerprint"
    )
    fingerprints = collect_sorted_tuples(
        settings.with_fingerprints(docs), "doc_id", "fingerprint"
    )
    assert [list(map(tuple, ngrams)) for _, ngrams in fingerprints] == [
        winnow(t, settings) for t in texts
    ]


def compare_fingerprints(
    spark, pairs: list[tuple], settings: Winnowing = Winnowing()
) -> list:
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(settings.fingerprint(name).alias(name) for name in "ab")
    )
    return fingerprints_df.select(
        jaccard_similarity("a", "b"), find_shared_ngrams("a", "b")
    ).collect()


def test_detects_and_locates_overlap_at_guarantee_threshold(spark):
    def make_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    def make_pair(n_shared: int, shift: int) -> tuple[str, str]:
        shared = make_words(f"s{shift}x", n_shared)
        left = make_words("a", 3) + shared + make_words("b", 9)
        right = make_words("c", shift) + shared
        return " ".join(left), " ".join(right)

    for shift, (similarity, matches) in enumerate(
        compare_fingerprints(spark, [make_pair(8, n) for n in range(50)])
    ):
        assert similarity > 0
        assert {match.right_position - match.left_position for match in matches} == {
            shift - 3
        }
    assert {
        similarity
        for similarity, _ in compare_fingerprints(
            spark, [make_pair(4, n) for n in range(50)]
        )
    } == {0}


def test_jaccard_similarity_of_equal_and_empty_texts(spark):
    pairs = [("a b", "a  b\n"), (None, ""), (None, "a"), ("a", "b")]
    assert [similarity for similarity, _ in compare_fingerprints(spark, pairs)] == [
        1,
        1,
        0,
        0,
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    Winnowing().with_fingerprints(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
