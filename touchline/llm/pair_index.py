"""Vectorised byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from touchline.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    positions_in_runs,
    run_start_mask,
)

_NO_SYMBOL = -1


class Merges:
    """The merge rules of a vocabulary in rank order, each as (left id, right id, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._table = np.array(merges, np.int64).reshape(-1, 3)
        left, right, merged = self._table.T
        ranks = np.arange(len(merged))
        creation_rank = np.full(self._table.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        self._pairs = pd.Index(left << 32 | right)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of non-empty words and return the resulting tokens and word offsets.

        Words are stored as linked lists that end in a shared sentinel node. Each step applies the
        lowest-ranked merge at all of its positions. This can only create pairs of higher rank,
        which are added to the index; stale index entries are skipped later.
        """
        sentinel = len(symbols)
        symbols = np.append(symbols, _NO_SYMBOL).astype(np.int32)
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[sentinel] = (
            sentinel
        )
        index = _PairPositionIndex()

        def index_pairs(positions: np.ndarray) -> None:
            pairs = (
                symbols[positions].astype(np.int64) << 32 | symbols[next_pos[positions]]
            )
            ranks = self._pairs.get_indexer(pairs)
            index.add(ranks[ranks >= 0], positions[ranks >= 0])

        index_pairs(np.arange(sentinel, dtype=np.int32))
        for rank, positions in index.by_rank():
            left, right, merged = self._table[rank].tolist()
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _NO_SYMBOL
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            index_pairs(np.concatenate([prev_pos[positions], positions]))

        has_symbol = symbols[:sentinel] != _NO_SYMBOL
        return symbols[:sentinel][has_symbol], sizes_to_offsets(
            group_sums(has_symbol, offsets)
        )


class _PairPositionIndex:
    """The positions of all mergeable pairs, keyed by merge rank."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        entries = np.sort(ranks << 32 | positions)
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, rank_positions in zip(
            ranks[starts].tolist(), np.split(positions, starts)[1:], strict=True
        ):
            if rank not in self._places:
                heapq.heappush(self._active, rank)
            self._places.setdefault(rank, []).append(rank_positions)

    def by_rank(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop (rank, positions) in ascending rank order, including ranks added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._places.pop(rank))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = next_pos[positions[:-1]] != positions[1:]
    return positions[positions_in_runs(is_run_start) % 2 == 0]
