"""BPE encoding and decoding of documents, matching the output of the ``tokenizers`` library.

No shuffle is required. Each task processes its partition in blocks and applies merges to all
distinct pre-tokens of a block at once, using a single pair occurrence index. Token ids are packed
into a binary column as little-endian unsigned 32-bit integers, the format that training reads.

Every function returns one row per input row, passes ``doc_id`` through unchanged (even if null or
duplicated) and ignores other columns. Null or empty text produces no tokens. Special tokens in the
text are recognised, but none are added.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from touchline.functions.columns import ColumnOrName, as_column
from touchline.llm.arrays import to_list_array
from touchline.llm.pre_tokenizer import SPLIT_BYTES
from touchline.llm.text import (
    iter_block_slices,
    from_bytes,
    select_id_and_text,
    to_bytes,
)
from touchline.llm.vocabulary import Vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"

Batches = Iterator[pa.RecordBatch]


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text without truncation. Returns ``doc_id``, ``n_tokens`` and packed ``ids``."""
    return select_id_and_text(docs_df).mapInArrow(
        lambda batches: _encode(batches, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and ``decoded``. Null ids decode to empty text."""
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )

    def decode_partition(batches: Batches) -> Batches:
        return (batch.drop_columns("ids") for batch in _decode(batches, vocabulary))

    return ids_df.mapInArrow(decode_partition, "doc_id long, decoded string")


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``encode`` and ``decode`` columns in one pass, to check for lossy tokenization."""
    return select_id_and_text(docs_df).mapInArrow(
        lambda batches: _decode(_encode(batches, vocabulary), vocabulary),
        f"{_ENCODED_SCHEMA}, decoded string",
    )


def unpack_ids(ids: ColumnOrName) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpacked(packed: pa.Array) -> pa.Array:
        values, offsets = _unpack(packed)
        return to_list_array(values.astype(np.int32), offsets)

    return unpacked(coalesce(as_column(ids), lit(b"")))


def _encode(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in batches:
        for block in iter_block_slices(batch["text"], SPLIT_BYTES):
            pre_tokens = vocabulary.split(batch["text"][block])
            token_ids = vocabulary.pieces(pre_tokens.distinct).take(pre_tokens.numbers)
            offsets = token_ids.offsets.to_numpy()[pre_tokens.bounds].astype(np.int64)
            data = token_ids.values.to_numpy().astype(_TOKEN_ID_DTYPE).view(np.uint8)
            packed = from_bytes(data, offsets * _TOKEN_ID_DTYPE.itemsize).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block],
                    "n_tokens": np.diff(offsets),
                    "ids": packed,
                }
            )


def _decode(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in batches:
        for block in iter_block_slices(batch["ids"]):
            texts = vocabulary.decode(*_unpack(batch["ids"][block]))
            yield batch[block].append_column("decoded", pa.array(texts, pa.string()))


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packed)
    if (offsets % _TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError(f"packed ids take {_TOKEN_ID_DTYPE.itemsize} bytes each")
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize
