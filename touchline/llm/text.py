"""Word tokenization and helpers for processing texts in blocks of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)

from touchline.functions.columns import ColumnOrName, as_column
from touchline.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    splitmix64_mix,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def iter_block_slices(
    values: pa.Array, max_bytes: int = _BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` each. An oversized string gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to one block of texts at a time, returning a column of ``return_type``."""

    @arrow_udf(return_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts)]
        )

    return map_blocks(text_or_empty(text))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at ``byte_offsets``."""
    offsets = np.ascontiguousarray(byte_offsets, np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, stored as byte offsets. Each text is newline-terminated."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: Callable = _is_not_space) -> "Words":
        """Split texts into runs of bytes matching ``is_word_byte`` (default: ``WORD_PATTERN``)."""
        data, byte_bounds = to_bytes(texts)
        data = np.insert(data, byte_bounds[1:], ord("\n"))
        byte_bounds = byte_bounds + np.arange(len(byte_bounds))
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def strings(self) -> pa.Array:
        """Return each word as a binary string."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return from_bytes(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.lengths

        def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64_mix(
                splitmix64_mix(
                    chunks[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
                + remaining.view(np.uint64)
            )

        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunk(
            self.starts[word_idx] + offset, lengths[word_idx] - offset
        )
        hashes[long_words] += group_sums(
            tail_hashes, sizes_to_offsets(n_tail_chunks), np.uint64
        )
        return hashes
