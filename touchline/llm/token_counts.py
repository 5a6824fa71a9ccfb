"""Count BPE tokens per document without materializing each document's token ids.

BPE merges run once per distinct pre-token in the corpus to get its piece count. A document's token
count is the sum of frequency times piece count over its distinct pre-tokens.

A few pre-tokens occur in nearly every document and would skew that join. Common pre-tokens are
therefore resolved with a map-side join against a bounded lookup table, and only the rest are
shuffled. Both paths produce the same counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    length,
    lit,
    monotonically_increasing_id,
)

from touchline.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    to_list_array,
    sizes_to_group_ids,
    run_start_mask,
)
from touchline.llm.pre_tokenizer import SPLIT_BYTES
from touchline.llm.text import iter_block_slices, select_id_and_text
from touchline.llm.vocabulary import Vocabulary
from touchline.sources.scratch import materialize

# A pre-token is common if it is short and recurs in a sample of roughly this many documents.
_SAMPLE_DOCUMENTS = 20_000
_MIN_COMMON_FREQUENCY = 3
_MAX_COMMON_LENGTH = 32

_FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token string, frequency long>>"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_common: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each document.

    Returns one row per input row, even with null or duplicate ids; other columns are ignored. Null
    or empty text has zero tokens. A special token in the text counts as one token, and none are
    added. The lookup table sent to each task holds at most ``max_common`` pre-tokens.
    """
    texts_df = select_id_and_text(docs)
    frequencies_df = _compute_pre_token_frequencies(
        texts_df,
        vocabulary,
        _collect_common_piece_counts(texts_df, vocabulary, max_common),
    )
    indexed_df = materialize(
        frequencies_df.withColumn("row", monotonically_increasing_id())
    )

    rare_df = indexed_df.select("row", inline("rare"))
    piece_counts_df = materialize(
        _with_piece_counts(rare_df.select("pre_token").distinct(), vocabulary)
    )
    n_rare_tokens = F.sum(col("frequency") * col("n_pieces")).alias("in_rare")
    counts_df = indexed_df.join(
        rare_df.join(piece_counts_df, "pre_token").groupBy("row").agg(n_rare_tokens),
        "row",
        "left",
    )
    n_tokens = col("n_tokens") + coalesce("in_rare", lit(0))
    return counts_df.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _with_piece_counts(pre_tokens_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``pre_token`` and ``n_pieces``. Batches are buffered since BPE is faster in bulk."""

    def count_pieces(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        pieces = vocabulary.pieces(combined["pre_token"])
        return combined.append_column("n_pieces", pieces.value_lengths())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(buffered.nbytes for buffered in buffer) >= SPLIT_BYTES // 4:
                yield count_pieces(buffer)
                buffer = []
        if buffer:
            yield count_pieces(buffer)

    return pre_tokens_df.select("pre_token").mapInArrow(
        process_partition, "pre_token string, n_pieces int"
    )


def _collect_common_piece_counts(
    texts_df: DataFrame, vocabulary: Vocabulary, max_common: int
) -> pa.Table:
    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], SPLIT_BYTES):
                pre_tokens = vocabulary.split(batch["text"][block])
                counts = np.bincount(pre_tokens.numbers)
                yield pa.record_batch({"pre_token": pre_tokens.distinct, "n": counts})

    sample_df = texts_df.sample(
        min(_SAMPLE_DOCUMENTS / max(texts_df.count(), 1), 1.0), seed=0
    )
    candidates = sample_df.mapInArrow(count_pre_tokens, "pre_token string, n long")
    candidates = candidates.filter(length("pre_token") <= _MAX_COMMON_LENGTH).groupBy(
        "pre_token"
    )
    common_df = candidates.agg(F.sum("n").alias("n")).filter(
        col("n") >= _MIN_COMMON_FREQUENCY
    )
    most_common_df = common_df.orderBy(desc("n"), "pre_token").limit(max_common)
    return _with_piece_counts(most_common_df, vocabulary).toArrow()


def _compute_pre_token_frequencies(
    texts_df: DataFrame, vocabulary: Vocabulary, common_lookup: pa.Table
) -> DataFrame:
    """Return each document's token count from common pre-tokens and its ``rare`` frequencies."""

    def count_block(docs: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens = vocabulary.split(docs["text"])
        lookup_idx = pc.index_in(pre_tokens.distinct, common_lookup["pre_token"])
        n_pieces = common_lookup["n_pieces"].take(lookup_idx).fill_null(0).to_numpy()

        keys = np.sort(
            sizes_to_group_ids(np.diff(pre_tokens.bounds)) << 32 | pre_tokens.numbers
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        (doc_idx, pre_token_idx), frequency = np.divmod(
            keys[run_starts], 1 << 32
        ), np.diff(run_starts, append=len(keys))
        offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(docs)))
        is_rare = n_pieces[pre_token_idx] == 0
        fields = [
            pre_tokens.distinct.take(pre_token_idx[is_rare]),
            pa.array(frequency[is_rare]),
        ]
        rare = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                "n_tokens": group_sums(frequency * n_pieces[pre_token_idx], offsets),
                "rare": to_list_array(
                    rare, sizes_to_offsets(group_sums(is_rare, offsets))
                ),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                count_block(batch[block])
                for block in iter_block_slices(batch["text"], SPLIT_BYTES)
            )

    return texts_df.mapInArrow(process_partition, _FREQUENCIES_SCHEMA)
