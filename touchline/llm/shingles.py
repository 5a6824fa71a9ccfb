"""Build hashed word shingle sets for a block of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    splitmix64_mix,
    concat_ranges,
    run_start_mask,
)
from touchline.llm.text import Words

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens, plus the offsets of each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none. A token's top byte decreases with shingle length and the other
    bytes hold the hash, so long shingles, which unrelated texts rarely share, sort first.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    last_word = first_word + np.repeat(np.minimum(word_counts, width) - 1, n_shingles)

    word_hashes = words.hashes()
    hashes = (last_word - first_word).view(np.uint64)
    for i in range(width):
        hashes = (
            hashes * _HASH_MULTIPLIER
            + word_hashes[np.minimum(first_word + i, last_word)]
        )
    byte_offsets = sizes_to_offsets(words.lengths)
    length_key = np.maximum(
        255 - (byte_offsets[last_word + 1] - byte_offsets[first_word]), 0
    )
    tokens = length_key.view(np.uint64) << 56 | splitmix64_mix(hashes) >> 8

    offsets = sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_distinct = run_start_mask(tokens)
    is_distinct[offsets[:-1][n_shingles > 0]] = True
    return tokens[is_distinct], sizes_to_offsets(group_sums(is_distinct, offsets))
