"""Verify the integrity of WARC archive replicas by comparing Merkle trees.

Each file has one tree. Leaves are record hashes, and each internal node hashes, in order, the
children that start in its byte range. Matching roots prove that two files are identical. When
roots differ, only the children of mismatched nodes are compared, level by level, so the cost of
locating corruption scales with the amount of corruption rather than the size of the archive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    struct,
    transform,
    unhex,
    when,
)

from touchline.llm.warc import read_warc
from touchline.sources.scratch import materialize

# Internal nodes span 2**15 bytes, then 2**21 and 2**27; the root spans the whole file.
_RANGE_BITS = (0, 15, 21, 27, 63)
_ROOT_LEVEL = len(_RANGE_BITS) - 1
_NODE_KEY = ["file", "offset"]


@dataclass(frozen=True)
class MerkleTrees:
    """The persisted Merkle trees of one replica, with one table per level from leaves to roots.

    Each node has a ``file``, its start ``offset``, its ``parent`` offset, a ``digest`` and the
    total ``length`` of its records. Leaf nodes also have the record's ``uri``.
    """

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, spark: SparkSession, archive_path: str, trees_path: str
    ) -> "MerkleTrees":
        """Hash every byte of the WARC files in ``archive_path``; write trees to ``trees_path``."""
        nodes_df = read_warc(spark, archive_path, with_content=False).select(
            *_NODE_KEY,
            "digest",
            "length",
            col("headers")["warc-target-uri"].alias("uri"),
        )
        levels = []
        for level in range(_ROOT_LEVEL + 1):
            bits = _RANGE_BITS[min(level + 1, _ROOT_LEVEL)]
            nodes_df = nodes_df.withColumn(
                "parent", shiftleft(shiftright("offset", bits), bits)
            )
            nodes_df.write.parquet(f"{trees_path}/level-{level}")
            levels.append(
                spark.read.schema(nodes_df.schema).parquet(
                    f"{trees_path}/level-{level}"
                )
            )
            nodes_df = _build_parent_nodes(levels[-1])
        return cls(tuple(levels))

    @classmethod
    def load(cls, spark: SparkSession, trees_path: str) -> "MerkleTrees":
        """Load trees built earlier, for example at archive creation or at another site."""
        return cls(
            tuple(
                spark.read.parquet(f"{trees_path}/level-{n}")
                for n in range(_ROOT_LEVEL + 1)
            )
        )

    def roots(self) -> DataFrame:
        """Return each ``file`` with its hex-encoded ``root`` hash."""
        return self.levels[_ROOT_LEVEL].select(
            "file", lower(F.hex("digest")).alias("root")
        )


def audit_replica(trusted: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return a replica's mismatches: ``file``, ``offset``, ``length``, ``uri`` and ``finding``.

    A trusted record is ``moved`` if its bytes appear at another offset in the replica's file, as
    after an insertion. Failing that, it is ``missing`` if the file is absent or ends before it, and
    ``damaged`` otherwise. Replica bytes that start at an offset with no trusted record, and are not
    a moved record, are ``unexpected``. Identical replicas, including empty ones, produce no rows.
    """
    mismatches_df = None
    for level in range(_ROOT_LEVEL, -1, -1):
        level_dfs = [trees.levels[level] for trees in (trusted, replica)]
        if mismatches_df is not None:
            parents_df = mismatches_df.select("file", col("offset").alias("parent"))
            level_dfs = [
                df.join(parents_df, ["file", "parent"], "semi") for df in level_dfs
            ]
        expected_df, found_df = (
            df.select(*_NODE_KEY, struct("*").alias(name))
            for df, name in zip(level_dfs, ("expected", "found"), strict=True)
        )
        joined_df = expected_df.join(found_df, _NODE_KEY, "full")
        mismatches_df = materialize(
            joined_df.filter("NOT expected.digest <=> found.digest")
        )
    return _classify_mismatches(mismatches_df, replica)


def _build_parent_nodes(nodes_df: DataFrame) -> DataFrame:
    children = array_sort(collect_list(struct("offset", "digest")))
    lines = transform(
        children, lambda child: concat_ws(" ", child["offset"], F.hex(child["digest"]))
    )
    digest = unhex(sha2(array_join(lines, "\n"), 256))
    parents_df = nodes_df.groupBy("file", "parent").agg(
        digest.alias("digest"), F.sum("length").alias("length")
    )
    return parents_df.withColumnRenamed("parent", "offset")


def _classify_mismatches(mismatches_df: DataFrame, replica: MerkleTrees) -> DataFrame:
    """Classify mismatched records as moved, damaged, missing or unexpected."""
    expected_df, found_df = (
        mismatches_df.select(f"{side}.*").dropna(subset="file")
        for side in ("expected", "found")
    )
    content_key = ["file", "digest"]
    found_digests_df = found_df.select(
        *content_key, lit(True).alias("moved")
    ).distinct()
    file_sizes_df = replica.levels[_ROOT_LEVEL].select(
        "file", col("length").alias("size")
    )
    finding = (
        when(col("moved"), "moved")
        .when(col("offset") < col("size"), "damaged")
        .otherwise("missing")
    )
    changed_df = expected_df.join(found_digests_df, content_key, "left").join(
        file_sizes_df, "file", "left"
    )
    added_df = (
        mismatches_df.filter("expected IS NULL")
        .select("found.*")
        .join(expected_df, content_key, "anti")
    )
    columns = [*_NODE_KEY, "length", "uri"]
    unexpected_df = added_df.select(*columns, lit("unexpected"))
    return changed_df.select(*columns, finding.alias("finding")).union(unexpected_df)
