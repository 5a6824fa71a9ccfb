"""Aggregate a fixed-size counter array over all texts in a corpus."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.text import iter_block_slices, text_or_empty

_STRIPE_CELLS = 2048
_STRIPES_ARROW_SCHEMA = pa.schema({"start": pa.int64(), "counts": pa.binary()})
_STRIPES_DDL = "start long, counts binary"


def aggregate_counters(
    docs_df: DataFrame,
    n_counters: int,
    update_fn: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Apply ``update_fn(counters, texts)`` to every block of texts and return the summed counters.

    Each task updates its own local counters. These are summed per stripe on the executors, so the
    driver collects only ``n_counters`` values regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _allocate_padded_counters(n_counters)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                update_fn(counters[:n_counters], batch["text"][block])
        starts = range(0, n_counters, _STRIPE_CELLS)
        yield _pack(
            {start: counters[start : start + _STRIPE_CELLS] for start in starts}
        )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = defaultdict(lambda: np.zeros(_STRIPE_CELLS, np.int64))
        for batch in batches:
            for stripe in batch.to_pylist():
                stripes[stripe["start"]] += _unpack(stripe["counts"])
        yield _pack(stripes)

    partials_df = docs_df.select(text_or_empty("text").alias("text")).mapInArrow(
        count_partition, _STRIPES_DDL
    )
    counters = _allocate_padded_counters(n_counters)
    for start, counts in (
        partials_df.repartition("start").mapInArrow(sum_stripes, _STRIPES_DDL).collect()
    ):
        counters[start : start + _STRIPE_CELLS] = _unpack(counts)
    return counters[:n_counters]


def _allocate_padded_counters(n_counters: int) -> np.ndarray:
    return np.zeros(n_counters + -n_counters % _STRIPE_CELLS, np.int64)


def _pack(stripes: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each non-zero stripe using the narrowest signed integer type that fits."""
    rows = [
        {
            "start": start,
            "counts": counts.astype(np.min_scalar_type(-max_abs - 1)).tobytes(),
        }
        for start, counts in stripes.items()
        if (max_abs := int(np.abs(counts).max()))
    ]
    return pa.RecordBatch.from_pylist(rows, _STRIPES_ARROW_SCHEMA)


def _unpack(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"i{len(counts) // _STRIPE_CELLS}")
