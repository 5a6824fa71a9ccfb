"""Tests comparing BPE token IDs, decoded texts and token counts with the tokenizers library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.tables import collect_sorted_tuples
from touchline.llm import bpe
from touchline.llm.pair_index import Merges
from touchline.llm.token_counts import count_tokens
from touchline.llm.vocabulary import Vocabulary, get_tokenizer_path
from touchline.sources.tables import create_small_dataframe

TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0 ᠎  　﻿",
    *[
        "  ",
        " ",
        " ",
        "a",
        "aaaa",
        "the",
        "The",
        "'s",
        "'LL",
        "7",
        "2024",
        "...",
        "!",
        "</w>",
    ],
    *[
        "é",
        "é",
        "́",
        "ß",
        "Σ",
        "İ",
        "漢",
        "한",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(path)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(99)),
    ]
    return [(None, "no id"), (0, None), *enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id int, text string")
    ).coalesce(2)


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


MERGES = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (3, 3, 5), (1, 2, 6), (4, 0, 7), (5, 6, 8)]


def naive_bpe_merge(word: list[int]) -> list[int]:
    for left, right, merged in MERGES:
        if (left, right) in (pairs := list(pairwise(word))):
            index = pairs.index((left, right))
            return naive_bpe_merge([*word[:index], merged, *word[index + 2 :]])
    return word


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=30), min_size=1))
def test_pair_index_matches_naive_bpe_merge(words):
    token_ids, offsets = Merges(MERGES).apply(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    merged = [word.tolist() for word in np.split(token_ids, offsets[1:-1])]
    assert merged == list(map(naive_bpe_merge, words))


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="come after"):
        Merges(MERGES[::-1])


def test_tokenization_matches_reference_on_unicode_edge_cases(vocabulary, library):
    rng = random.Random(2)
    sampled_code_points = rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 4000)
    chars = list(map(chr, [*range(0x200)] * 8 + sampled_code_points))
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, char], k=rng.randrange(12))) + char
        for char in chars
    ]
    texts += [f"{char} a{char}B {char}{char}1 !{char}" for char in chars[:0x200]]
    words = vocabulary.split(pa.array(texts))
    token_ids = vocabulary.pieces(words.distinct).take(words.numbers)
    for text, (start, end) in zip(texts, pairwise(words.bounds), strict=True):
        assert token_ids[start:end].flatten().to_pylist() == encode_with_reference(
            library, text
        ), ascii(text)


def test_encode_and_decode_match_reference(docs, rows, vocabulary, library):
    expected = [(doc_id, encode_with_reference(library, text)) for doc_id, text in rows]
    encoded_df = bpe.encode(docs, vocabulary)
    unpacked_df = encoded_df.withColumn("ids", bpe.unpack_ids("ids"))
    assert collect_sorted_tuples(unpacked_df) == [
        (doc_id, len(ids), ids) for doc_id, ids in expected
    ]
    expected_texts = [
        (doc_id, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert collect_sorted_tuples(bpe.decode(encoded_df, vocabulary)) == expected_texts
    assert (
        collect_sorted_tuples(bpe.round_trip(docs, vocabulary), "doc_id", "decoded")
        == expected_texts
    )


def test_decoding_arbitrary_ids_matches_reference(vocabulary, library):
    rng = np.random.default_rng(3)
    ids = np.concatenate(
        [rng.integers(256, size=3000), np.arange(library.get_vocab_size())]
    )
    offsets = np.append(np.arange(0, len(ids), 5), len(ids))
    sequences = [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])]
    assert vocabulary.decode(ids, offsets) == [
        library.decode(sequence, skip_special_tokens=False) for sequence in sequences
    ]


@pytest.mark.parametrize("max_common", [0, 50])
def test_token_counts_match_reference_with_small_max_common(
    docs, rows, vocabulary, library, max_common
):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(library, text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(count_tokens(docs, vocabulary, max_common)) == expected


@pytest.mark.parametrize(
    ("section", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("decoder", {"type": "Metaspace"}),
        ("pre_tokenizer", {"use_regex": False}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, section, change):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {section: config[section] | change})
    )
    with pytest.raises(ValueError):
        Vocabulary(str(tmp_path / "other.json"))
