"""Exact window functions over groups that may be too large for one task.

A standard window sorts a whole group in one task. Here a skewed group is range-partitioned into
slices that are processed in parallel. Each slice receives what it needs from the preceding ones:
partial aggregates for ranks and running sums, and overlapping rows for trailing frames. Other
groups are not split, and without skew the plan is that of a standard window.

Throughout, ``keys`` define the groups (none means one group), ``order`` is ascending, and
``id_columns`` uniquely identify a row. The input is read more than once, so materialize it first
if it is expensive to compute.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    rank,
    row_number,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType

from touchline import settings
from touchline.functions.columns import ColumnOrName, as_column, nested_literal
from touchline.operators.skew import (
    HOT_KEY_MIN_SAMPLES,
    SAMPLES_PER_SLICE,
    collect_sample,
    has_key_hash,
    key_hash,
)

_PASSED = "_passed"
_BAND = "_band"
_SPREAD = "_spread"
_GROUP = "_group"
_CARRY = "_carry"

# Builds the output columns, keyed by name, for a given window spec.
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# Maps each output column to its aggregate function (F.sum or F.max) and input column.
_AggregateSpecs = Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` if ``n_rows`` is too large for the configured shuffle partitions.

    A subsequent window over ``keys`` reuses this shuffle instead of adding its own.
    """
    spark = rows.sparkSession
    n_tasks = settings.get_num_sort_tasks(spark, n_rows)
    if n_tasks == settings.get_shuffle_partitions(spark):
        return rows
    return rows.repartition(n_tasks, *keys)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, optionally numbered from 1 as ``position``.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark applies the
    limit before the shuffle, so skewed groups need no slicing. The order may be descending.
    """
    name = position or "_position"
    numbered = rows.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_rows = numbered.filter(col(name) <= limit)
    return top_rows if position else top_rows.drop(name)


def with_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    id_columns: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
    n_rows: int = 0,
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` rows. The order must have no ties.

    The rows at the end of a slice are replicated to the next one, which reads but does not emit
    them. This takes one shuffle, like a standard window. ``n_rows``, if known, sizes its tasks.
    """
    boundaries = _SliceBoundaries(
        rows, keys, order, id_columns, overlap=lookback, n_rows=n_rows
    )
    if not boundaries:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return repartition_for_sort(rows, keys, n_rows).withColumns(
            build_columns(group_window)
        )
    # Each slice ends in two boundaries that enclose its overlap, so odd counts mark overlap rows.
    boundary_count = col(_PASSED)
    slice_offsets = when(boundary_count % 2 == 1, lit([0, 1])).otherwise(lit([0]))
    return (
        boundaries.located(rows)
        .withColumn("_onward", explode(slice_offsets))
        .withColumn("_slice", floor(boundary_count / 2) + col("_onward"))
        .transform(repartition_for_sort, [*keys, "_slice"], n_rows)
        .withColumns(build_columns(Window.partitionBy(*keys, "_slice").orderBy(*order)))
        .filter(col("_onward") == 0)
        .drop(_PASSED, "_onward", "_slice")
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    id_columns: Sequence[str],
    name: str,
    is_small: bool = False,
) -> DataFrame:
    """Add each row's rank in its group (1 plus the number of strictly earlier rows) as a bigint.

    A table known to fit in one task (``is_small``) skips skew detection and is read only once.
    """

    def build_rank(window: WindowSpec) -> dict[str, Column]:
        return {name: rank().over(window).cast("bigint")}

    if is_small:
        return rows.withColumns(build_rank(Window.partitionBy(*keys).orderBy(*order)))
    return _SliceBoundaries(rows, keys, order, id_columns).accumulate(
        rows, build_rank, {name: (F.sum, lit(1))}
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, str],
    n_rows: int = 0,
) -> DataFrame:
    """Add cumulative sums per group, including the current row. The order must have no ties.

    ``n_rows``, if known, sizes the sort tasks.
    """
    agg_specs = {name: (F.sum, source) for name, source in sums.items()}

    def build_running_sums(window: WindowSpec) -> dict[str, Column]:
        return _aggregate_over_window(
            agg_specs, window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    boundaries = _SliceBoundaries(rows, keys, order, [*keys, *order], n_rows=n_rows)
    return boundaries.accumulate(rows, build_running_sums, agg_specs)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    maxima: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add maxima over the group's preceding rows, or null if none. The order must have no ties."""
    agg_specs = {name: (F.max, source) for name, source in maxima.items()}

    def build_maxima(window: WindowSpec) -> dict[str, Column]:
        return _aggregate_over_window(
            agg_specs, window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return _SliceBoundaries(rows, keys, order, [*keys, *order]).accumulate(
        rows, build_maxima, agg_specs
    )


def with_prior_day_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    date_column: str,
    id_columns: Sequence[str],
    sums: Mapping[str, ColumnOrName],
    maxima: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add sums and maxima over the group's rows from strictly earlier days, or null if none."""
    agg_specs = {name: (F.sum, source) for name, source in sums.items()}
    agg_specs |= {name: (F.max, source) for name, source in maxima.items()}

    def build_aggs(window: WindowSpec) -> dict[str, Column]:
        return _aggregate_over_window(
            agg_specs, window.rangeBetween(Window.unboundedPreceding, -1)
        )

    return _SliceBoundaries(
        rows, keys, [unix_date(date_column)], id_columns
    ).accumulate(rows, build_aggs, agg_specs)


class _SliceBoundaries:
    """Range boundaries that split a table's skewed groups into slices.

    The boundaries are sampled rows, embedded in the plan as a sorted literal. A row's slice is thus
    a pure function of its values and is stable across task retries. There are at most
    ``settings.get_max_slices`` slices, regardless of table size. With an ``overlap``, each boundary
    is preceded by another at least that many rows earlier.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        id_columns: Sequence[ColumnOrName],
        overlap: int = 0,
        n_rows: int = 0,
    ):
        self._keys = keys
        self._order = order
        self._identity = id_columns
        self._n_rows = n_rows
        sort_columns = enumerate([*keys, *order])
        sort_key = struct(
            *(as_column(column).alias(f"c{index}") for index, column in sort_columns)
        )

        samples_by_group = defaultdict(list)
        for group_hash, sample in collect_sample(
            rows, [key_hash(keys), sort_key], id_columns, n_rows
        ):
            samples_by_group[group_hash, sample[: len(keys)]].append(sample)
        skewed = {
            key: samples
            for key, samples in samples_by_group.items()
            if len(samples) >= HOT_KEY_MIN_SAMPLES
        }
        boundaries = [
            boundary
            for samples in skewed.values()
            for boundary in _choose_boundaries(samples, overlap)
        ]
        self._count = len(boundaries)
        if boundaries:
            sort_key_type = rows.select(sort_key).schema[0].dataType.toNullable()
            sorted_boundaries = [
                boundary.asDict()
                for boundary in sorted(boundaries, key=_nulls_first_key)
            ]
            self._place = sort_key.cast(sort_key_type)
            self._cuts = nested_literal(sorted_boundaries, ArrayType(sort_key_type))
            self._is_crowded = has_key_hash(
                keys, (group_hash for group_hash, _ in skewed)
            )

    def __bool__(self) -> bool:
        return self._count > 0

    def located(self, rows: DataFrame) -> DataFrame:
        """Add the number of boundaries before each row of a skewed group, using binary search."""
        steps = lit([1 << bit for bit in reversed(range(self._count.bit_length()))])

        def binary_search(place: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                is_before = get(self._cuts, index + step - 1) < place
                return when(is_before, index + step).otherwise(index)

            return aggregate(steps, lit(0), advance)

        # Pass the sort key as a lambda argument so it is evaluated once rather than at each step.
        boundary_count = transform(array(self._place), binary_search)[0]
        return rows.withColumn(_PASSED, when(self._is_crowded, boundary_count))

    def accumulate(
        self, rows: DataFrame, build_columns: WindowColumns, agg_specs: _AggregateSpecs
    ) -> DataFrame:
        """Compute window columns per band, then merge in the aggregates of the preceding bands."""
        if not self:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return repartition_for_sort(rows, self._keys, self._n_rows).withColumns(
                build_columns(group_window)
            )
        band_window = Window.partitionBy(*self._keys, _BAND, _SPREAD).orderBy(
            *self._order
        )
        merged_columns = {
            name: _merge_partial_aggregates(agg_func, col(name), col(_CARRY)[name])
            for name, (agg_func, _) in agg_specs.items()
        }
        # At most three bands per boundary, so the settings bound the broadcast size, not the data.
        prefix_aggregates = broadcast(self._carries(rows, agg_specs))
        return (
            self._banded(rows)
            .transform(
                repartition_for_sort, [*self._keys, _BAND, _SPREAD], self._n_rows
            )
            .withColumns(build_columns(band_window))
            .withColumn(_GROUP, self._group())
            .join(prefix_aggregates, [_GROUP, _BAND], "left")
            .withColumns(merged_columns)
            .drop(_PASSED, _BAND, _SPREAD, _GROUP, _CARRY)
        )

    def _banded(self, rows: DataFrame) -> DataFrame:
        """Assign bands: rows between two boundaries form one, and rows equal to a boundary another.

        A band of ties may be very large. None of its rows precedes another, so they can safely be
        salted across tasks.
        """
        is_tie = get(self._cuts, _PASSED).eqNullSafe(self._place)
        salt = when(is_tie, pmod(F.hash(*self._identity), lit(self._count + 1)))
        band = 2 * col(_PASSED) + is_tie.cast("int")
        return self.located(rows).withColumns({_BAND: band, _SPREAD: salt})

    def _carries(self, rows: DataFrame, agg_specs: _AggregateSpecs) -> DataFrame:
        """For each band of a skewed group, aggregate all preceding bands."""
        group_window = Window.partitionBy(_GROUP).orderBy(_BAND)
        preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_columns = (
            agg_func(name).over(preceding).alias(name)
            for name, (agg_func, _) in agg_specs.items()
        )
        return (
            self._banded(rows.filter(self._is_crowded))
            .groupBy(self._group().alias(_GROUP), _BAND)
            .agg(
                *(
                    agg_func(source).alias(name)
                    for name, (agg_func, source) in agg_specs.items()
                )
            )
            .select(_GROUP, _BAND, struct(*prefix_columns).alias(_CARRY))
        )

    def _group(self) -> Column:
        """Pack the keys into one join key that works even if they are null or there are none."""
        return struct(lit(0), *self._keys)


def _choose_boundaries(samples: list[Row], overlap: int) -> list[Row]:
    """Choose evenly spaced boundaries from one group's samples, avoiding a tiny final slice."""
    sorted_samples = sorted(samples, key=_nulls_first_key)
    step = max(SAMPLES_PER_SLICE, overlap + 1)
    slice_ends = range(step - 1, len(sorted_samples) - step // 2, step)
    return [
        sorted_samples[end - offset] for end in slice_ends for offset in {overlap, 0}
    ]


def _aggregate_over_window(
    agg_specs: _AggregateSpecs, frame: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg_func(source).over(frame)
        for name, (agg_func, source) in agg_specs.items()
    }


def _merge_partial_aggregates(
    agg_func: Callable, current: Column, preceding: Column
) -> Column:
    """Return the sum or maximum of two partial aggregates, either of which may be null."""
    if agg_func is F.max:
        return greatest(current, preceding)
    return coalesce(current + preceding, current, preceding)


def _nulls_first_key(place: Row) -> list[tuple]:
    """Return a Python sort key that matches Spark's ascending, nulls-first order."""
    return [(value is not None, value) for value in place]
