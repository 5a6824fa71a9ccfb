"""NumPy helpers for ragged arrays, stored as a flat array of values plus group offsets."""

import numpy as np
import pyarrow as pa


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` of all groups."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each group, returning 0 for empty groups. The groups must cover all values."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(is_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask of run starts."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(np.where(is_start, indices, 0))


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values and return the dense indices and the dictionary."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
