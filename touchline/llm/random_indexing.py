"""Random indexing word vectors (Kanerva et al., 2000), mean-pooled into document vectors.

Each word has a fixed sparse index vector with a few +1 and -1 entries. Its context vector is the
sum of the index vectors of its neighbours across the corpus, rotated by one position to distinguish
left from right context. Each word has two lookups: one by word hash and one by word shape (case,
digits, punctuation, length, and whether it repeats the previous word). Shapes also cover
out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import run_start_mask
from touchline.llm.counters import aggregate_counters
from touchline.llm.text import Words

# Byte classes encoded in a word shape, one bit each. All other bytes set the next bit.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?'\"()-",
    bytes(range(0x80, 0x100)),
)
_BYTE_TO_CLASS = {
    byte: class_id for class_id, members in enumerate(_BYTE_CLASSES) for byte in members
}
_BYTE_CLASS_BITS = np.array(
    [1 << _BYTE_TO_CLASS.get(byte, len(_BYTE_CLASSES)) for byte in range(256)], np.uint8
)
_LENGTH_BANDS = (2, 6, 20)
# Six bits for the byte classes, two for the length bucket and one for the repeat flag.
_N_SHAPES = 1 << 9

_SIGNS = (1, -1, 1, -1)
_POOLING_BATCH_SIZE = 1 << 12
# The mean vector of a very short text is noisy, so shrink it towards the corpus mean.
_SMOOTHING_WORDS = 3


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per word shape, followed by one row per word hash bucket."""

    vectors: np.ndarray

    @property
    def n_features(self) -> int:
        """The dimension of a pooled document vector."""
        return 2 * self.vectors.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Concatenate the mean shape vector and the mean word hash vector of each text.
        A text with no words gets the zero vector, which is the corpus mean."""
        words = Words.of(texts)
        indices = _get_embedding_indices(words, len(self.vectors))
        pooled = np.zeros((len(texts), 2, self.vectors.shape[1]), np.float32)
        for i, word_indices in enumerate(np.split(indices, words.bounds[1:-1])):
            for start in range(0, len(word_indices), _POOLING_BATCH_SIZE):
                pooled[i] += self.vectors.take(
                    word_indices[start : start + _POOLING_BATCH_SIZE], 0
                ).sum(0)
        pooled /= (words.counts + _SMOOTHING_WORDS)[:, None, None]
        return pooled.reshape(len(texts), self.n_features)


def learn_word_vectors(
    docs: DataFrame, n_rows: int = 1 << 15, dimension: int = 48, seed: int = 0
) -> WordVectors:
    """Learn word vectors by accumulating every word's context in a fixed-size table.

    Each context vector is L2-normalised and added to the word's own index vector, so words with
    similar contexts remain distinguishable. Vectors are centred on the corpus mean.
    """
    rng = np.random.default_rng(seed)
    positions = rng.integers(dimension, size=(len(_SIGNS), n_rows), dtype=np.int32)
    left_positions = (positions - 1) % dimension
    right_positions = (positions + 1) % dimension
    width = dimension + 1

    def add_contexts(counters: np.ndarray, texts: pa.Array) -> None:
        words = Words.of(texts)
        indices = _get_embedding_indices(words, n_rows)
        right_idx = np.flatnonzero(_has_previous_word(words))
        left = indices[right_idx - 1].ravel()
        right = indices[right_idx].ravel()
        for target, neighbour, shifted in (
            (right, left, left_positions),
            (left, right, right_positions),
        ):
            for sign, position in zip(_SIGNS, shifted, strict=True):
                np.add.at(counters, target * width + position[neighbour], sign)
        np.add.at(counters, indices.ravel() * width + dimension, 1)

    totals = aggregate_counters(docs, n_rows * width, add_contexts).reshape(
        n_rows, width
    )
    context_vectors = totals[:, :dimension].astype(np.float32)
    frequency = totals[:, dimension]
    index_vectors = np.zeros_like(context_vectors)
    for sign, position in zip(_SIGNS, positions, strict=True):
        index_vectors[np.arange(n_rows), position] += sign
    return WordVectors(
        _centre_vectors(
            _l2_normalise(context_vectors) + _l2_normalise(index_vectors), frequency
        )
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _centre_vectors(vectors: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    tables = zip(
        np.split(vectors, [_N_SHAPES]), np.split(frequency, [_N_SHAPES]), strict=True
    )
    centred = [
        table - counts @ table / max(counts.sum(), 1) for table, counts in tables
    ]
    return np.concatenate(centred, dtype=np.float32)


def _has_previous_word(words: Words) -> np.ndarray:
    has_previous = np.ones(len(words.starts), bool)
    has_previous[words.bounds[:-1][words.counts > 0]] = False
    return has_previous


def _get_embedding_indices(words: Words, n_rows: int) -> np.ndarray:
    """Return the embedding table indices of each word's shape and hash bucket."""
    hashes = words.hashes()
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    class_bits = np.bitwise_or.reduceat(_BYTE_CLASS_BITS[words.data], boundaries)[
        ::2
    ].astype(np.int64)
    is_repeat = ~run_start_mask(hashes) & _has_previous_word(words)
    shapes = (
        class_bits << 3
        | sum(words.lengths >= band for band in _LENGTH_BANDS) << 1
        | is_repeat
    )
    return np.column_stack(
        [shapes, _N_SHAPES + (hashes % (n_rows - _N_SHAPES)).view(np.int64)]
    )
