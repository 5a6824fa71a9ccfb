"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    extract_shingles,
    find_similar_pairs,
    find_connected_components,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_tuples
from touchline.llm.arrays import sizes_to_offsets
from touchline.llm.components import connected_components
from touchline.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from touchline.llm.prefix_signatures import PrefixScheme
from touchline.llm.shingles import shingle_sets
from touchline.sources.tables import create_small_dataframe


def compute_signatures(
    sets: list[set[int]], grade_by_token: dict[int, int], threshold: float
) -> list[dict]:
    """Return a mapping from signature to miss count for each set."""
    tokens = [token for token_set in sets for token in sorted(token_set)]
    signature_arrays = PrefixScheme(Fraction(str(threshold))).signatures(
        np.array(tokens, np.uint64),
        sizes_to_offsets(np.array(list(map(len, sets)))),
        np.array([grade_by_token[token] for token in tokens], np.uint8),
    )
    signatures_by_set = [{} for _ in sets]
    for set_index, signature, misses in zip(*signature_arrays, strict=True):
        signatures_by_set[set_index][signature] = misses
    return signatures_by_set


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingle_overlaps_match_reference(width):
    rng = random.Random(width)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "two words",
        "É one",
        "é one",
        "one one",
    ]
    texts += [generate_text(rng, rng.randrange(30), vocabulary=4) for _ in range(40)]
    tokens, offsets = shingle_sets(pa.array(texts), width)
    actual = [
        set(doc_tokens.tolist()) for doc_tokens in np.split(tokens, offsets[1:-1])
    ]
    expected = [extract_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
@pytest.mark.parametrize(
    "grades", [[0], [2], [9], [0, 0, 1, 4, 5, 9], [0, 3, 9, 9, 9, 9]]
)
def test_sets_at_threshold_share_signature_within_miss_limit(threshold, grades):
    rng = random.Random(len(grades))
    for union_size in [*range(1, 70), 127, 128, 129, 140, 300]:
        grade_by_token = {
            rng.getrandbits(64): rng.choice(grades) for _ in range(union_size)
        }
        tokens = list(grade_by_token)
        if union_size % 2:
            tokens.sort(key=lambda token: (grade_by_token[token], token), reverse=True)
        n_shared = -(-union_size * Fraction(str(threshold)) // 1)
        split_index = rng.choice([n_shared, rng.randint(n_shared, union_size)])
        sets = [
            set(tokens[:split_index]),
            set(tokens[:n_shared] + tokens[split_index:]),
        ]
        left, right = compute_signatures(sets, grade_by_token, threshold)
        assert any(
            left[signature] <= len(sets[0]) - n_shared
            and right[signature] <= len(sets[1]) - n_shared
            for signature in left.keys() & right.keys()
        )


def test_multi_token_signatures_reduce_candidates_for_frequent_tokens():
    rng = random.Random(1)
    tokens = [rng.getrandbits(64) for _ in range(2000)]
    sets = [set(rng.sample(tokens, 100)) for _ in range(100)]

    def count_candidates(grade: int) -> int:
        signatures = compute_signatures(sets, dict.fromkeys(tokens, grade), 0.8)
        return sum(
            not a.keys().isdisjoint(b)
            for a in signatures
            for b in signatures
            if a is not b
        )

    singles, pairs, triples = map(count_candidates, (0, 2, 9))
    assert singles > 3 * pairs > 9 * triples


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build a corpus of near-threshold, chained, shared-passage, duplicate and unrelated texts."""
    rng = random.Random(2)
    base_text = generate_text(rng, 70)
    passage = generate_text(rng, 120)
    long_text = generate_text(rng, 6000)
    chain = [generate_text(rng, 130)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        make_near_duplicate(rng, long_text, 40),
        *chain,
    ]
    corpus += [
        make_near_duplicate(rng, base_text, rng.randint(1, 4)) for _ in range(200)
    ]
    corpus += [f"{passage} {generate_text(rng, rng.randrange(60))}" for _ in range(60)]
    corpus += [generate_text(rng, rng.randint(1, 80)) for _ in range(60)] + [
        chain[3].upper()
    ] * 50
    rng.shuffle(corpus)
    return corpus


@pytest.fixture(scope="module")
def sets(texts) -> list[frozenset]:
    return [extract_shingles(text, 3) for text in texts]


@pytest.fixture(scope="module")
def join(spark, texts) -> JaccardJoin:
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    return JaccardJoin(
        docs, shingle_words=3, threshold=0.8, sketch_cells=50_000, tile_rows=16
    )


def test_components_match_brute_force(join, sets):
    component_ids = find_connected_components(
        range(len(sets)), find_similar_pairs(sets, 0.8)
    )
    assert collect_sorted_tuples(join.components()) == [
        (n, len(sets[n]), component_ids[n]) for n in component_ids
    ]


def test_links_and_copies_cover_all_similar_pairs(join, sets):
    canonical_ids = {shingles: sets.index(shingles) for shingles in sets}
    assert collect_sorted_tuples(join.copies()) == [
        (n, canonical_ids[shingles]) for n, shingles in enumerate(sets) if shingles
    ]
    distinct_sets = [
        shingles if canonical_ids[shingles] == n else frozenset()
        for n, shingles in enumerate(sets)
    ]
    expected = [
        (*pair, similarity)
        for pair, similarity in sorted(find_similar_pairs(distinct_sets, 0.8).items())
    ]
    assert collect_sorted_tuples(join.links()) == expected


def test_comparison_count_is_linear_for_near_duplicates_and_templates(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    template = generate_text(rng, 170)
    texts = [make_near_duplicate(rng, original, 1) for _ in range(1500)]
    texts += [
        f"{template} {' '.join(f'{n}x{pos}' for pos in range(30))}" for n in range(1500)
    ]
    pair_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(self, pairs):
        pair_counts.append(pairs.count())
        return original_verified(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    join = JaccardJoin(create_documents_df(spark, texts))
    expected = [(n, 0 if n < 1500 else n) for n in range(3000)]
    assert (
        collect_sorted_tuples(join.components(), "doc_id", "component_id") == expected
    )
    assert sum(pair_counts) < 1500
    assert join._members.filter("doc_id >= 1500").isEmpty()


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(4)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (5, text),
        (8, make_near_duplicate(rng, text, 1)),
        (8, other_text),
        (9, other_text),
    ]
    rows += [(None, text), (1, None), (2, None), (-3, "alone")]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.names == docs.schema.names
    expected = [(None, text), (-3, "alone"), (1, None), (2, None), (5, text)]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(100, 400)),
        (7, 7),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "left bigint, right bigint")
    )
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(components_df):
        members[component].append(node)
    assert members == {-20: list(range(-19, 20)), 100: [*range(101, 400), 999]}


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        JaccardJoin(create_documents_df(spark, []), **options)


def test_duplicate_rows_are_verified_once(spark):
    text = generate_text(random.Random(11), 200)
    rows = [(1, text), (2, f"{text} more")] * 40 + [
        (3, f"{text} else"),
        (4, "far apart"),
    ]
    join = JaccardJoin(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    assert collect_sorted_tuples(join.links(), "left", "right") == [
        (1, 2),
        (1, 3),
        (2, 3),
    ]
