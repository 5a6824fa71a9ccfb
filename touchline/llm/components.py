"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from touchline.sources.scratch import ScratchTableManager


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the (``left``, ``right``) edge list to its ``component_id``.

    The component id is the smallest id in the component, and that node has no output row. No step
    collects a node's adjacency list, and the number of steps is logarithmic in the component size.
    """
    scratch_tables = ScratchTableManager()
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    edges = scratch_tables.replace(
        "edges", pairs_df.select(*endpoints).filter("high > low").distinct()
    )
    for step in cycle((_large_star, _small_star)):
        # Materializing both join sides lets AQE split partitions skewed by high-degree nodes.
        nodes = scratch_tables.replace("nodes", _find_min_neighbours(edges))
        if nodes.filter("n_lower > 1 OR has_higher").isEmpty():
            return edges.select(
                col("high").alias("doc_id"), col("low").alias("component_id")
            )
        edges = scratch_tables.replace("edges", step(edges, nodes).distinct())


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining on ``doc_id``. Unmatched rows use their own ``doc_id``."""
    joined_df = df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour with a lower id."""
    high_endpoint = struct(col("high").alias("node"), col("low").alias("lower"))
    low_endpoint = struct(
        col("low").alias("node"), lit(None).cast("long").alias("lower")
    )
    nodes = edges.select(inline(array(high_endpoint, low_endpoint))).groupBy("node")
    return nodes.agg(
        F.min("lower").alias("lowest"),
        count("lower").alias("n_lower"),
        bool_or(col("lower").isNull()).alias("has_higher"),
    ).filter("n_lower > 0")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum lower neighbour, if it has one."""
    joined_df = edges.join(nodes, col("low") == col("node"), "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined_df = edges.join(nodes, col("high") == col("node"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("lowest").alias("low"))
