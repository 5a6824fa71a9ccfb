"""Train/test splits of labelled matches.

Every split reduces to a row-level predicate, so neither set is shuffled and both can be read any
number of times.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, as_column, nested_literal
from touchline.operators.layout import get_existing_columns
from touchline.operators.ordered import with_rank
from touchline.schema import MATCH_KEY, POSITION_COLUMNS, ROW_ID
from touchline.sources.scratch import materialize

# The fraction of rows held out when there are no seasons, and the seed for random sampling.
TEST_SHARE = Fraction(1, 5)
SEED = 42

_DRAW_BUCKET_BITS = 10
_OFFSET_DIGITS = 19

# Only about a thousandth of the rows are ranked. Up to this many, slicing is not worth the cost.
_MAX_UNCUT_DRAWS = 250_000


@dataclass(frozen=True)
class Split:
    """Rows flagged with ``is_test``, and the name under which the split is reported."""

    rows: DataFrame
    name: str

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(~col("is_test"))

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(col("is_test"))


def latest_season(df: DataFrame) -> str | None:
    """Return the latest season in lexicographic order."""
    return df.agg(F.max("season")).first()[0]


def split_last_season(df: DataFrame) -> Split:
    """Hold out the latest season. Rows without a season are training rows."""
    season = latest_season(df)
    is_test = lit(False) if season is None else col("season").eqNullSafe(season)
    return Split(df.withColumn("is_test", is_test), f"season_last_as_test({season})")


def split_chronological(df: DataFrame, test_fraction: Fraction = TEST_SHARE) -> Split:
    """Hold out the last rows by date and teams; the training row count is rounded down.

    Without dates, rows are ordered by ``row_id`` or ``POSITION_COLUMNS``, or else by read order.
    """
    df, id_columns = _ensure_row_ids(df)
    order = (
        get_existing_columns(df, MATCH_KEY)
        if "match_date" in df.columns
        else [_id_bucket(id_columns)]
    )

    def get_train_quotas(sizes: Mapping[Any, int]) -> dict[Any, int]:
        return {
            group: math.floor(size * (1 - test_fraction))
            for group, size in sizes.items()
        }

    is_train = _is_within_quota(
        df, lit("all"), [*order, *id_columns], id_columns, get_train_quotas
    )
    name = f"last_{round(100 * test_fraction)}_percent_as_test"
    return Split(df.withColumn("is_test", ~is_train), name)


def split_stratified(
    df: DataFrame, test_fraction: Fraction = TEST_SHARE, seed: int = SEED
) -> Split:
    """Hold out a random fraction of each result class, with exact quotas.

    Sampling uses a seeded hash of ``row_id``, or of the whole row if there is none, so it does not
    depend on how the table is stored or ordered.
    """
    row_hash = xxhash64(
        lit(seed), *(get_existing_columns(df, ROW_ID) or sorted(df.columns))
    )
    df, id_columns = _ensure_row_ids(df)
    order = [shiftright(row_hash, 64 - _DRAW_BUCKET_BITS), row_hash, *id_columns]
    is_test = _is_within_quota(
        df,
        col("ftr"),
        order,
        id_columns,
        lambda sizes: stratified_quotas(sizes, test_fraction),
        max_uncut_rows=_MAX_UNCUT_DRAWS,
    )
    percent = round(100 * test_fraction)
    name = f"stratified_random_{100 - percent}_{percent}"
    return Split(df.withColumn("is_test", is_test), name)


def stratified_quotas(
    sizes: Mapping[str, int], test_fraction: Fraction
) -> dict[str, int]:
    """Allocate test rows to classes by the largest remainder method, rounding the total up."""
    total = sum(sizes.values())
    n_test = math.ceil(total * test_fraction)
    quotas = {label: n_test * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _ensure_row_ids(df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    """Return the DataFrame and its id columns, generating row ids if it has none."""
    if id_columns := get_existing_columns(df, ROW_ID) or get_existing_columns(
        df, POSITION_COLUMNS
    ):
        return df, id_columns
    return materialize(df.withColumn(*ROW_ID, monotonically_increasing_id())), ROW_ID


def _id_bucket(id_columns: Sequence[str]) -> Column:
    """Return a bucket that is non-decreasing in id order: for positions, the row's file split."""
    if tuple(id_columns) != tuple(POSITION_COLUMNS):
        return lit(0)
    file, offset, _ = POSITION_COLUMNS
    return concat_ws("\0", file, lpad(col(offset).cast("string"), _OFFSET_DIGITS, "0"))


def _is_within_quota(
    df: DataFrame,
    group: Column,
    order: Sequence[ColumnOrName],
    id_columns: Sequence[str],
    get_quotas: Callable[[Mapping[Any, int]], Mapping[Any, int]],
    max_uncut_rows: int = 0,
) -> Column:
    """Build a predicate that selects the first rows of each group, up to the group's quota.

    There must be few groups, and the leading column of ``order`` must have bounded cardinality,
    such as days. Its values form buckets, whose counts show where each quota is reached. Only that
    bucket is ranked, to find the last included row. Up to ``max_uncut_rows`` rows are ranked in one
    pass, without slicing.
    """
    sort_key = struct(
        *(as_column(column).alias(f"c{index}") for index, column in enumerate(order))
    )
    keyed_df = df.select(
        group.alias("group"),
        as_column(order[0]).alias("bucket"),
        sort_key.alias("place"),
        *id_columns,
    )
    bucket_sizes = defaultdict(dict)
    for name, bucket, count in keyed_df.groupBy("group", "bucket").count().collect():
        bucket_sizes[name][bucket] = count
    quotas = get_quotas(
        {name: sum(buckets.values()) for name, buckets in bucket_sizes.items()}
    )
    cutoffs = {
        name: _locate_bucket(bucket_sizes[name], quota)
        for name, quota in quotas.items()
        if quota
    }

    in_cutoff_bucket = _any_of(
        (col("group") == name) & col("bucket").eqNullSafe(bucket)
        for name, (bucket, _) in cutoffs.items()
    )
    is_cutoff_row = _any_of(
        (col("group") == name) & (col("rank") == rank)
        for name, (_, rank) in cutoffs.items()
    )
    sort_columns = [f"place.c{index}" for index in range(len(order))]
    is_small = (
        sum(bucket_sizes[name][bucket] for name, (bucket, _) in cutoffs.items())
        <= max_uncut_rows
    )
    ranked = with_rank(
        keyed_df.filter(in_cutoff_bucket),
        ["group"],
        sort_columns,
        id_columns,
        "rank",
        is_small,
    )
    sort_key_type = keyed_df.schema["place"].dataType
    return _any_of(
        (group == cutoff_row.group)
        & (sort_key <= nested_literal(cutoff_row.place.asDict(), sort_key_type))
        for cutoff_row in ranked.filter(is_cutoff_row).collect()
    )


def _locate_bucket(bucket_sizes: Mapping[Any, int], position: int) -> tuple[Any, int]:
    """Return the bucket containing a 1-based position, and the position within that bucket."""
    for bucket in sorted(bucket_sizes, key=lambda value: (value is not None, value)):
        if position <= bucket_sizes[bucket]:
            return bucket, position
        position -= bucket_sizes[bucket]
    raise ValueError("the share of test rows must lie between 0 and 1")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
