"""Shuffle a DataFrame uniformly at random into equal-sized shards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from touchline.llm.arrays import run_start_mask
from touchline.llm.communication_matrix import matrix_row
from touchline.sources.scratch import materialize

# A block is an input partition, or a chunk of 2**20 rows from a larger partition.
_BLOCK_BITS = 20
_PARTS_PER_BLOCK = 8


def shard_rows(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and ``slot``, with slots contiguous from 0.

    Shard sizes differ by at most one. Each input partition samples how many rows to send to each
    destination and selects them by random permutation; after a single exchange, each destination
    permutes its rows again. Shards are split into parts (slot ranges smaller than an input
    partition) to avoid sending a whole shard through one task. The input is materialized first so
    that a retried task produces the same assignment.

    Row values are ignored: nulls and duplicates are treated like any other row, and empty input
    gives empty output. Existing ``shard`` and ``slot`` columns are replaced. The result is
    deterministic for the same seed and input partitions.
    """
    if n_shards < 1:
        raise ValueError("need at least one shard")
    row = struct("*").alias("row")
    row_id = monotonically_increasing_id().alias("origin")
    indexed_df = materialize(rows.drop("shard", "slot").select(row, row_id))
    counts_df = indexed_df.groupBy(
        shiftright("origin", _BLOCK_BITS).alias("block")
    ).count()
    block_ids, block_sizes = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("block").columns
    )

    assigned_df = indexed_df.withColumn(
        "part", _destination_part(block_ids, block_sizes, n_shards, seed)
    )
    assigned_df = assigned_df.select("row", "part.*", "origin")
    window = Window.partitionBy("shard", "first_slot").orderBy(
        xxhash64(lit(seed), "origin")
    )
    slot = col("first_slot") + row_number().over(window) - 1
    return assigned_df.select("row", "shard", slot.alias("slot")).select(
        "row.*", "shard", "slot"
    )


def _split_evenly(total: int, n_splits: int) -> np.ndarray:
    return total // n_splits + (np.arange(n_splits) < total % n_splits)


def _destination_part(
    block_ids: np.ndarray, block_sizes: np.ndarray, n_shards: int, seed: int
) -> Column:
    """Map each ``origin`` row id to the shard and first slot of its destination part."""
    n_parts = -(-_PARTS_PER_BLOCK * max(len(block_ids), 1) // n_shards)
    shard_sizes = _split_evenly(int(block_sizes.sum()), n_shards)
    part_sizes = np.array([_split_evenly(size, n_parts) for size in shard_sizes])
    first_slots = (part_sizes.cumsum(axis=1) - part_sizes).ravel()
    shard_ids = np.repeat(np.arange(n_shards, dtype=np.int32), n_parts)

    def sample_destinations(block_id: int) -> np.ndarray:
        index = int(np.searchsorted(block_ids, block_id))
        rows_per_part = matrix_row(index, block_sizes, part_sizes.ravel(), seed)
        rng = np.random.default_rng([seed, index, index + 1])
        return rng.permutation(np.repeat(np.arange(len(rows_per_part)), rows_per_part))

    @arrow_udf("shard int, first_slot long")
    def assign_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_block_id, destinations = None, None
        for batch in batches:
            row_ids, assignments = batch.to_numpy(), []
            for run in np.split(
                row_ids, np.flatnonzero(run_start_mask(row_ids >> _BLOCK_BITS))[1:]
            ):
                if (block_id := run[0] >> _BLOCK_BITS) != current_block_id:
                    current_block_id = block_id
                    destinations = sample_destinations(block_id)
                assignments.append(destinations[run - (block_id << _BLOCK_BITS)])
            part_ids = np.concatenate(assignments)
            yield pa.StructArray.from_arrays(
                [shard_ids[part_ids], first_slots[part_ids]], ["shard", "first_slot"]
            )

    return assign_parts("origin")
