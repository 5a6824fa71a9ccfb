"""Mix the sources of a corpus to target weights, using whole documents and exact budgets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, as_column, prevent_filter_pushdown
from touchline.llm.subset_sum import select_counts_for_budget
from touchline.sources.scratch import materialize

_SIZE_GROUP_KEY = ["origin", "size"]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to the sources in code
    point order, with the null source last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_sources = materialize(sorted_sources.withColumns(position_cols))
    partition_stats = sorted_sources.groupBy("part").agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    # This unpartitioned window sees one row per Spark partition, regardless of the source count.
    partition_offset = F.sum("n").over(Window.orderBy("part")) - col("n")
    ranked = sorted_sources.join(
        partition_stats.select(
            "part", (partition_offset - col("first")).alias("shift")
        ),
        "part",
    )
    weight_index = ((col("place") + col("shift")) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, ``budget_share`` times the total size, is allocated to sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_repeats`` times its source's size, and
    the excess is redistributed. A source gets as many full passes as its target allows. For the
    remainder, ``select_counts_for_budget`` determines how many documents of each size to sample,
    and a hash of ``doc_id`` and ``seed`` selects them.

    Returns one row per input row: the original row as the struct ``document``, its ``size``, its
    source's ``source_size`` and ``target``, and its number of ``copies``. Null is treated as a
    regular source, and a source without a weight gets no budget. A null or negative size counts
    as 0; such documents are included only in full passes. Duplicate rows are separate documents.
    The result does not depend on how the input is partitioned. The input is scanned twice.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError("need a budget share of at least 0 and at least one repeat")
    sample_key = xxhash64(lit(seed), "doc_id")
    # Documents of one source and size are ranked within hash ranges (stripes), about one per task.
    stripe_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    keyed_docs = docs.select(
        struct("*").alias("document"),
        source_key,
        prevent_filter_pushdown(greatest(as_column(size).cast("long"), lit(0))).alias(
            "size"
        ),
        sample_key.alias("draw"),
        shiftright(sample_key, 64 - stripe_bits).alias("stripe"),
    )
    stripe_counts = materialize(
        keyed_docs.groupBy(*_SIZE_GROUP_KEY, "stripe").agg(count("*").alias("n"))
    )
    sources = stripe_counts.groupBy("origin").agg(
        F.sum(col("size") * col("n")).alias("source_size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(sources.join(weights, "origin", "left").fillna(0, "weight"))
    targets = _compute_source_targets(sources, budget_share, max_repeats)

    size_counts = (
        stripe_counts.groupBy(*_SIZE_GROUP_KEY)
        .agg(F.sum("n").alias("n"))
        .join(targets, "origin")
    )
    stripe_offset = F.sum("n").over(
        Window.partitionBy(*_SIZE_GROUP_KEY).orderBy("stripe")
    ) - col("n")
    quotas = stripe_counts.join(
        _compute_sampling_quotas(size_counts, seed), _SIZE_GROUP_KEY
    )
    quotas = quotas.withColumn("quota", col("quota") - stripe_offset)

    tiebreaker = F.hash(to_json("document"))
    stripe_window = Window.partitionBy(*_SIZE_GROUP_KEY, "stripe").orderBy(
        "draw", tiebreaker
    )
    is_sampled = row_number().over(stripe_window) <= col("quota")
    copies = (col("passes") + is_sampled.cast("int")).alias("copies")
    plan = keyed_docs.join(quotas, [*_SIZE_GROUP_KEY, "stripe"])
    return plan.select("document", "size", "source_size", "target", copies)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return the input rows of ``plan_mix`` with all columns, each repeated ``copies`` times."""
    repeats = explode(array_repeat(lit(True), col("copies")))
    return plan.select("document", repeats).select("document.*")


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Increase the size per unit weight until the uncapped sources use the remaining budget."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight").cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(cap, weight * size_per_weight)
            ).drop("weight")
        size_per_weight = next_size_per_weight


def _compute_sampling_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Compute each source's full ``passes`` and its ``quota`` of additional documents per size.

    A task sees only a source's distinct sizes: at most sqrt(2 n) + 1 for a source of n words.
    """

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        sizes = source["size"].to_numpy()
        counts = source["n"].to_numpy()
        target = source["target"][0].as_py()
        source_size = source["source_size"][0].as_py()
        passes, remainder = divmod(round(target), max(source_size, 1))
        quota = np.zeros(len(sizes), np.int64)
        is_nonempty = sizes > 0
        quota[is_nonempty] = select_counts_for_budget(
            sizes[is_nonempty],
            counts[is_nonempty],
            remainder,
            np.random.default_rng(seed),
        )
        source = source.append_column(
            "passes", pa.array(np.full(len(sizes), passes, np.int32))
        )
        return source.append_column("quota", pa.array(quota))

    schema = size_counts.withColumns(
        {"passes": lit(0), "quota": lit(0).cast("long")}
    ).schema
    return (
        size_counts.groupBy("origin")
        .applyInArrow(compute_source_quotas, schema.simpleString())
        .drop("n")
    )
