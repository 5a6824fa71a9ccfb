"""Hot key detection and salted joins for skewed data.

One team, file, day or duplicated match may account for a large part of a table. Such hot keys are
detected by sampling. The sample only affects partitioning; no row is ever dropped.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from touchline import settings
from touchline.functions.columns import ColumnOrName, nested_literal
from touchline.sources.tables import create_small_dataframe

# The number of sampled rows that represent one slice, the unit of work hot keys are split into.
SAMPLES_PER_SLICE = 32

# A key is hot if it spans at least three slices, which is about one full shuffle partition.
HOT_KEY_MIN_SAMPLES = 3 * SAMPLES_PER_SLICE

_SALT_COLUMN = "_salt"


def collect_sample(
    rows: DataFrame,
    columns: Sequence[ColumnOrName],
    id_columns: Sequence[ColumnOrName],
    n_rows: int = 0,
) -> list[Row]:
    """Collect a uniform sample of at most ``SAMPLES_PER_SLICE`` rows per possible slice.

    Rows are sampled by a hash of ``id_columns``, which uniquely identify them. Spark pushes that
    filter down to the scan, so other rows are not parsed. Sampled rows are hashed into one bucket
    per slice and each bucket is capped, which bounds the result in a single pass. A table whose
    ``n_rows`` is known to be large has more slices.
    """
    spark = rows.sparkSession
    stride = max(1, settings.get_min_slice_rows(spark) // SAMPLES_PER_SLICE)
    row_hash = xxhash64(*id_columns)
    bucket = pmod(xxhash64(row_hash), lit(settings.get_max_slices(spark, n_rows)))
    return (
        rows.filter(row_hash % stride == 0)
        .withColumn(
            "_turn", row_number().over(Window.partitionBy(bucket).orderBy(row_hash))
        )
        .filter(col("_turn") <= SAMPLES_PER_SLICE)
        .select(*columns)
        .collect()
    )


def key_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Hash the key columns for use with ``has_key_hash``."""
    return xxhash64(lit(0), *keys)


def has_key_hash(keys: Sequence[ColumnOrName], hashes: Iterable[int]) -> Column:
    """Check whether a row's key hash is in ``hashes``, using a hash set lookup."""
    return key_hash(keys).isin(list(hashes))


class Salt:
    """An extra join key that splits a skewed table's hot keys into slices.

    Each row of the skewed table gets one of its key's salt values, and each lookup row is
    replicated to all of them. Other keys have a single salt value and are not replicated. A
    ``Salt`` can be reused for any number of joins of the table or its subsets.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], id_columns: Sequence[str]):
        self._keys = list(keys)
        self._identity = id_columns
        sample_counts = Counter(
            row[0] for row in collect_sample(rows, [key_hash(keys)], id_columns)
        )
        self._crowded = {
            key: count // SAMPLES_PER_SLICE
            for key, count in sample_counts.items()
            if count >= HOT_KEY_MIN_SAMPLES
        }

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed table to a ``lookup`` with few rows per key and matching key types.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Both sides may be large.
        """
        if not self._crowded:
            return rows.join(lookup, self._keys, how)
        salted_lookup = lookup.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._n_salts - 1))
        )
        return (
            self._scattered(rows)
            .join(salted_lookup, [*self._keys, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    def partition(self, rows: DataFrame) -> DataFrame:
        """Pre-partition the skewed table for ``join`` so it can be cached and joined repeatedly."""
        if not self._crowded:
            return rows.repartition(*self._keys)
        return self._scattered(rows).repartition(*self._keys, _SALT_COLUMN)

    @property
    def slice_number(self) -> Column:
        """The salt value of a row in the skewed table: its slice index within its key."""
        return pmod(F.hash(*self._identity), self._n_salts)

    @cached_property
    def _n_salts(self) -> Column:
        n_slices = nested_literal(self._crowded, "map<string, int>")[
            key_hash(self._keys).cast("string")
        ]
        return when(has_key_hash(self._keys, self._crowded), n_slices).otherwise(1)

    def _scattered(self, rows: DataFrame) -> DataFrame:
        if _SALT_COLUMN in rows.columns:
            return rows
        return rows.withColumn(_SALT_COLUMN, self.slice_number)


class SkewProfile:
    """The estimated size of each ``group`` in a table, and its hot key hashes (``crowded``).

    Rows are sampled as in ``collect_sample``, but counted on the executors. Like that sample, the
    profile only affects partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        id_columns: Sequence[str],
        group: str,
    ):
        self._keys, self._group = keys, group
        self._stride = max(
            1, settings.get_min_slice_rows(rows.sparkSession) // SAMPLES_PER_SLICE
        )
        is_hot_key = col("count") >= HOT_KEY_MIN_SAMPLES
        group_stats = (
            rows.filter(xxhash64(*id_columns) % self._stride == 0)
            .groupBy(group, key_hash(keys).alias("key"))
            .count()
            .groupBy(group)
            .agg(
                F.sum(when(is_hot_key, 1).otherwise(col("count"))),
                collect_list(when(is_hot_key, col("key"))),
            )
            .collect()
        )
        self._sizes = {value: size for value, size, _ in sorted(group_stats)}
        self.crowded = [key for *_, hashes in group_stats for key in hashes]

    def gathered(self, rows: DataFrame, name: str) -> DataFrame:
        """Range-partition the groups into balanced partitions, adding the partition id as ``name``.

        A large group is split by key. Rows with hot keys must already have been reduced, as the
        size estimates exclude their volume.
        """
        spark, sizes = rows.sparkSession, self._sizes
        *starts, n_samples = accumulate(sizes.values(), initial=0)
        # These tasks sort full-width rows, so each gets half as many as in a sort of a few columns.
        n_tasks = settings.get_num_sort_tasks(spark, 2 * self._stride * n_samples)
        group_ranges = create_small_dataframe(
            spark,
            zip(sizes, starts, sizes.values(), strict=True),
            f"{self._group} int, _start bigint, _size bigint",
        )
        offset = col("_start") + pmod(key_hash(self._keys), "_size")
        fallback_id = pmod(self._group, lit(n_tasks))
        partition_id = coalesce(
            floor(offset * n_tasks / max(n_samples, 1)), fallback_id
        ).cast("int")
        joined = rows.join(broadcast(group_ranges), self._group, "left")
        return joined.select(*rows.columns, partition_id.alias(name)).repartitionById(
            n_tasks, name
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting any hot keys."""
    return Salt(rows, keys, id_columns).join(rows, lookup, how)
