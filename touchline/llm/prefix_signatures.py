"""Prefix filtering with token combinations: any two similar shingle sets share a signature.

All sets use the same global token order, rarest first. A rare token is a signature by itself.
Frequent tokens are hashed into groups and form signatures only as pairs or triples within a group,
which is far more selective (Wang et al., "Local Similarity Search for Unstructured Text", 2016).
A prefix is extended until another set would have to lack more of its tokens than the threshold
allows in order to share none of its signatures.

The number of groups scales with set size, keeping the signature count proportional to text length.
Sets are therefore compared by level: a pair is compared at level floor(log2(smaller size)).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    splitmix64_mix,
    sizes_to_group_ids,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)

# The low bits of a signature encode its level and whether it consists of frequent tokens.
LEVEL_MASK = 0b011111
FREQUENT_BIT = 0b100000

_RARE_DOC_FREQUENCY = 32
_MIN_GRADE_FOR_TRIPLES = 5
# The first token of a pair group and the first two of a triple group complete no signature.
_IDLE_TOKENS_PER_GROUP = 3
_MIN_PARITY_BITS = 1024


def frequency_grades(counts: np.ndarray) -> np.ndarray:
    """Map sketch counts to log-scale frequency grades: 0 for rare tokens, plus 1 per doubling."""
    noise = np.median(counts)
    excess = (counts - noise) / (_RARE_DOC_FREQUENCY + 4 * np.sqrt(noise))
    return np.ceil(np.log2(np.maximum(excess, 1))).astype(np.uint8)


@dataclass(frozen=True)
class PrefixScheme:
    """Generate prefix signatures and parity bitmaps for a given Jaccard threshold."""

    threshold: Fraction

    def signatures(
        self, tokens: np.ndarray, offsets: np.ndarray, grades: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, value and miss count of every signature.

        The miss count is a lower bound on how many of the set's tokens another set lacks, if this
        is the first signature they share. ``grades`` holds the frequency grade of each token.
        """
        sizes = np.diff(offsets)
        rarity_order = np.argsort(
            sizes_to_group_ids(sizes) << 8 | grades, kind="stable"
        )
        set_ids, levels = self._entries(sizes)
        n_groups = self._group_count(levels)
        max_misses = (sizes - self._min_overlap(sizes))[set_ids]
        prefix_lengths = np.minimum(
            max_misses + 1 + _IDLE_TOKENS_PER_GROUP * n_groups, sizes[set_ids]
        )

        entry_ids = sizes_to_group_ids(prefix_lengths)
        prefix_indices = rarity_order[concat_ranges(offsets[set_ids], prefix_lengths)]
        prefix_tokens = tokens[prefix_indices]
        prefix_grades = grades[prefix_indices]
        arity = 1 + np.digitize(prefix_grades, [1, _MIN_GRADE_FOR_TRIPLES]) * (
            n_groups[entry_ids] > 0
        )
        group_ids = (splitmix64_mix(prefix_tokens) >> 1).view(np.int64) % np.where(
            arity > 1, n_groups[entry_ids], 1
        )
        group_keys = entry_ids << 34 | arity << 32 | group_ids
        group_order = np.argsort(group_keys, kind="stable")
        rank_in_group = positions_in_runs(run_start_mask(group_keys[group_order]))

        can_emit = np.empty(len(prefix_tokens), bool)
        can_emit[group_order] = rank_in_group >= arity[group_order] - 1
        emit_offsets = sizes_to_offsets(can_emit)
        misses = (
            emit_offsets[:-1]
            - emit_offsets[sizes_to_offsets(prefix_lengths)[:-1]][entry_ids]
        )
        is_signature_end = (can_emit & (misses <= max_misses[entry_ids]))[group_order]

        combinations = [
            _hash_token_combinations(
                prefix_tokens[group_order],
                rank_in_group,
                is_signature_end & (arity[group_order] == size),
                size,
            )
            for size in (1, 2, 3)
        ]
        last_pos = group_order[
            np.concatenate([positions for positions, _ in combinations])
        ]
        hashes = np.concatenate([hashes for _, hashes in combinations]).view(np.int64)
        values = (
            hashes << 6
            | FREQUENT_BIT * (prefix_grades[last_pos] > 0)
            | levels[entry_ids[last_pos]]
        )
        return set_ids[entry_ids[last_pos]], values, misses[last_pos]

    def parities(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Build a parity bitmap for each set and level, in which every token toggles one bit.

        The Hamming distance between two bitmaps of the same level is a lower bound on the size of
        the sets' symmetric difference.
        """
        sizes = np.diff(offsets)
        set_ids, levels = self._entries(sizes)
        n_bits = np.maximum(4 << levels, _MIN_PARITY_BITS)
        bit_offsets = sizes_to_offsets(n_bits)
        entry_ids = sizes_to_group_ids(sizes[set_ids])
        entry_tokens = tokens[concat_ranges(offsets[set_ids], sizes[set_ids])].view(
            np.int64
        )
        flip_counts = np.zeros(bit_offsets[-1], np.uint8)
        np.add.at(
            flip_counts,
            bit_offsets[entry_ids] + (entry_tokens & (n_bits - 1)[entry_ids]),
            np.uint8(1),
        )
        bitmaps = to_list_array(
            np.packbits(flip_counts & 1).view(np.int64), bit_offsets // 64
        )
        entries = pa.StructArray.from_arrays(
            [pa.array(levels), bitmaps], ["level", "parity"]
        )
        return to_list_array(
            entries, sizes_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
        )

    def _min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each set with every level from that of its smallest possible match up to its own."""
        min_level, max_level = (
            np.frexp(n)[1].astype(np.int64) - 1
            for n in (self._min_overlap(sizes), sizes)
        )
        n_levels = np.where(sizes > 0, max_level - min_level + 1, 0)
        return sizes_to_group_ids(n_levels), concat_ranges(min_level, n_levels)

    def _group_count(self, levels: np.ndarray) -> np.ndarray:
        """Return the number of token groups for each level.

        This is about one per prefix token, capped so that any qualifying overlap completes a
        signature in some group. The smallest sets get no groups and use single-token signatures.
        """
        min_overlap = self._min_overlap(1 << levels)
        return np.minimum(
            2 * ((1 << levels) - min_overlap) + 1,
            (min_overlap - 1) // _IDLE_TOKENS_PER_GROUP,
        )


def _hash_token_combinations(
    tokens: np.ndarray,
    rank_in_group: np.ndarray,
    is_signature_end: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last position and hash of each combination of ``size`` tokens within a group that
    ends at a token flagged in ``is_signature_end``. Each group's tokens must be contiguous, and
    ``rank_in_group`` gives each token's zero-based position in its group."""
    last_pos = first_pos = np.flatnonzero(is_signature_end)
    hashes = splitmix64_mix(tokens[last_pos])
    for _ in range(size - 1):
        n_choices = rank_in_group[first_pos]
        last_pos = np.repeat(last_pos, n_choices)
        first_pos = concat_ranges(first_pos - n_choices, n_choices)
        hashes = splitmix64_mix(np.repeat(hashes, n_choices) + tokens[first_pos])
    return last_pos, hashes
