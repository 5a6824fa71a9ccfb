"""Exact word, character and repetition counts used by the text quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from touchline.functions.columns import ColumnOrName
from touchline.llm.arrays import (
    group_sums,
    dictionary_encode,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from touchline.llm.text import Words, from_bytes, map_texts

# Character classes to count, keyed by output field name.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
_REPEAT_WIDTH = 3

STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of ``STATISTICS`` for the full text. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines``
    counts the lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    a trigram that occurs more than once in the text, including its first occurrence.
    """
    return map_texts(
        text, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text_byte_keys = sizes_to_group_ids(np.diff(words.byte_bounds)) << 8 | words.data
    histogram = np.bincount(text_byte_keys, minlength=len(texts) << 8).reshape(-1, 256)
    continuation_bytes = histogram[:, 0x80:0xC0].sum(axis=1)
    columns = [
        words.counts,
        group_sums(words.lengths, words.bounds) - continuation_bytes,
        *(
            histogram[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_CLASSES.values()
        ),
        *_count_lines(words),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    text_idx = np.searchsorted(words.byte_bounds, offsets[:-1], "right") - 1
    line_keys = np.sort(
        (text_idx << 32 | dictionary_encode(from_bytes(words.data, offsets))[0])[
            has_word
        ]
    )
    duplicate_keys = line_keys[~run_start_mask(line_keys)]
    return tuple(
        np.bincount(keys >> 32, minlength=len(words.counts))
        for keys in (line_keys, duplicate_keys)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-gram ids are built one word at a time, so equal ids mean the same words in the same text.
    """
    n_ngrams = np.maximum(words.counts - _REPEAT_WIDTH + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_ngrams)
    codes = dictionary_encode(words.strings())[0]
    ngram_ids = sizes_to_group_ids(n_ngrams)
    for i in range(_REPEAT_WIDTH):
        ngram_ids = dictionary_encode(ngram_ids << 32 | codes[starts + i])[0].astype(
            np.int64
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return group_sums(is_covered, words.bounds)
