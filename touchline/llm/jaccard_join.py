"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents that share a prefix signature form a bucket, whose leader is its most typical member.
Buckets with the same leader form a candidate group, so every similar pair shares at least one
group. Size, prefix position and parity bitmap filters prune most pairs; the remaining candidates
are verified against their texts.

Connected components do not require every edge. Each document is first compared with its nearest
leader, which connects a cluster of near-duplicates in linear time. After that, only pairs that are
still in different components are compared, in tiles of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.arrays import group_sums, splitmix64_mix
from touchline.llm.components import connected_components, with_component
from touchline.llm.counters import aggregate_counters
from touchline.llm.id_filter import (
    filter_candidate_matches,
    filter_definite_non_matches,
    exclude_ids,
)
from touchline.llm.prefix_signatures import (
    FREQUENT_BIT,
    LEVEL_MASK,
    PrefixScheme,
    frequency_grades,
)
from touchline.llm.shingles import shingle_sets
from touchline.llm.text import iter_block_slices, select_id_and_text, map_texts
from touchline.sources.scratch import materialize

_CANDIDATE_GROUP_KEY = ["leader", "level"]
_PROFILE_SCHEMA = (
    "n_shingles long, digest struct<low long, high long>,"
    " levels array<struct<level long, parity array<long>>>"
)


class JaccardJoin:
    """Index a corpus to find document pairs with a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``shingle_words``-word shingles, ASCII-lowercased
    and compared by 64-bit fingerprint. A shorter text is a single shingle. A text that is null or
    has no words has an empty set and matches nothing; neither does a row with a null ``doc_id``.
    Rows that share an id count as one document, which has the matches of all its texts. Other
    columns are ignored.

    Token frequencies are estimated with a corpus-wide sketch of ``sketch_cells`` counters.
    ``sketch_cells`` and ``tile_rows`` affect performance only, never the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        sketch_cells: int = 1 << 21,
        tile_rows: int = 256,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "need at least one word per shingle and a threshold in (0, 1]"
            )
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_rows = tile_rows

        texts = select_id_and_text(docs)
        scheme = PrefixScheme(self._threshold)
        self._sets = materialize(_compute_profiles(texts, shingle_words, scheme))
        self._linkable = self._sets.filter("doc_id IS NOT NULL AND n_shingles > 0")
        self._texts = _deduplicate_rows(texts.dropna(), self._linkable.select("doc_id"))
        self._representatives = materialize(
            self._linkable.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("doc_id"), first("levels").alias("levels")
            )
        )
        signatures = _compute_signatures(
            self._texts, shingle_words, scheme, sketch_cells
        )
        bitmaps = self._representatives.select("doc_id", "n_shingles", inline("levels"))
        members = materialize(
            _build_candidate_groups(signatures).join(bitmaps, ["doc_id", "level"])
        )
        self._members = materialize(self._within_reach(members))

    def copies(self) -> DataFrame:
        """Map ``doc_id`` to ``representative``, the smallest id with the same non-empty set."""
        representatives = self._representatives.select(
            "digest", col("doc_id").alias("representative")
        )
        return self._linkable.join(representatives, "digest").select(
            "doc_id", "representative"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives (``left`` < ``right``) with ``jaccard``.

        A cluster of n near-duplicates has O(n^2) pairs. Use ``components`` unless all are needed.
        """
        singletons = self._members.withColumn("component_id", col("doc_id"))
        return self._verified(self._open_pairs(singletons))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row, where
        ``component_id`` is the smallest id in the row's connected component."""
        edge_cols = "left", "right"
        initial_components = connected_components(
            self._verified(self._closest_leaders())
        )
        remaining_edges = self._verified(
            self._open_pairs(with_component(self._members, initial_components))
        )
        edges = (
            remaining_edges.select(*edge_cols)
            .union(initial_components.toDF(*edge_cols))
            .union(self.copies().toDF(*edge_cols))
        )
        sizes = self._sets.select("doc_id", "n_shingles")
        return with_component(sizes, connected_components(edges))

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Keep the members whose ``misses`` still allow a match in their candidate group.

        The smaller set of a pair could also match a set of its own size, and the larger must be
        able to match the smallest such set. This prunes, in linear time, large groups of
        documents that share a lot of boilerplate and nothing else.
        """
        size = col("n_shingles")
        max_overlap = col("n_shingles") - col("misses")
        smaller_candidates = members.filter(self._is_enough(max_overlap, 2 * size))
        min_sizes = materialize(
            smaller_candidates.groupBy(*_CANDIDATE_GROUP_KEY).agg(
                F.min(size).alias("smallest")
            )
        )
        can_match = self._is_enough(max_overlap, size + col("smallest"))
        return (
            members.join(min_sizes, _CANDIDATE_GROUP_KEY)
            .filter(can_match)
            .drop("smallest")
        )

    def _closest_leaders(self) -> DataFrame:
        """Pair each document with at most one leader, the nearest by bitmap Hamming distance."""
        non_leaders = self._members.filter("doc_id != leader").select(
            *_CANDIDATE_GROUP_KEY, _member_struct("a")
        )
        leaders = self._members.filter("doc_id = leader").select(
            *_CANDIDATE_GROUP_KEY, _member_struct("b")
        )
        pairs = non_leaders.join(leaders, _CANDIDATE_GROUP_KEY).filter(self._may_link())
        closest = F.min(struct(_parity_distance().alias("distance"), "leader"))
        return pairs.groupBy(col("a.doc_id").alias("left")).agg(
            closest["leader"].alias("right")
        )

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Return the candidate pairs within each group that span different components.

        Every such pair has a member outside the group's largest component, so pairs within that
        component are never generated.
        """
        component_sizes = members.groupBy(*_CANDIDATE_GROUP_KEY, "component_id").count()
        largest = F.max(struct("count", "component_id"))
        groups = component_sizes.groupBy(*_CANDIDATE_GROUP_KEY).agg(
            largest["component_id"].alias("largest"),
            ceil((F.sum("count") - largest["count"]) / self._tile_rows).alias("n_rows"),
            ceil(F.sum("count") / self._tile_rows).alias("n_columns"),
        )
        candidates = materialize(
            members.join(materialize(groups.filter("n_rows > 0")), _CANDIDATE_GROUP_KEY)
        )
        candidates = candidates.withColumn(
            "outside", col("component_id") != col("largest")
        )

        def assign_tiles(
            df: DataFrame, side: str, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return df.select(
                *_CANDIDATE_GROUP_KEY,
                pmod(xxhash64("doc_id"), f"n_{hash_axis}s").alias(hash_axis),
                explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1)).alias(
                    replicate_axis
                ),
                _member_struct(side, "component_id", "outside"),
            )

        outside_largest = assign_tiles(
            candidates.filter("outside"), "a", "row", "column"
        )
        pairs = outside_largest.join(
            assign_tiles(candidates, "b", "column", "row"),
            [*_CANDIDATE_GROUP_KEY, "row", "column"],
        )
        is_canonical_order = expr("NOT b.outside OR a.component_id < b.component_id")
        pairs = pairs.filter(is_canonical_order & self._may_link())
        id_cols = "a.doc_id", "b.doc_id"
        return pairs.select(
            least(*id_cols).alias("left"), greatest(*id_cols).alias("right")
        ).distinct()

    def _may_link(self) -> Column:
        """Check whether members ``a`` and ``b`` could meet the threshold, without reading texts."""
        total = expr("a.n_shingles + b.n_shingles")
        position_bound = expr("least(a.n_shingles - a.misses, b.n_shingles - b.misses)")
        parity_bound = shiftright(total - _parity_distance(), 1)
        return self._is_enough(position_bound, total) & self._is_enough(
            parity_bound, total
        )

    def _is_enough(self, overlap: Column, total: Column) -> Column:
        union = total - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose texts meet the threshold, with their ``jaccard`` similarity."""
        pairs = materialize(pairs)
        candidate_ids = pairs.select(explode(array("left", "right")).alias("doc_id"))
        texts = filter_candidate_matches(self._texts, candidate_ids)
        for side in ("left", "right"):
            pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
        counts = _shingle_overlap("left_text", "right_text", self._width)
        pair_counts = materialize(pairs.select("left", "right", counts.alias("counts")))
        overlap = col("counts.overlap")
        total = col("counts.total")
        similar_pairs = pair_counts.filter(self._is_enough(overlap, total))
        return similar_pairs.select(
            "left", "right", (overlap / (total - overlap)).alias("jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id from each ``JaccardJoin`` component.

    If several rows share that id, the one that sorts first is kept. Rows with a null id or no
    words are never treated as near-duplicates. All columns are preserved.
    """
    components = JaccardJoin(docs, shingle_words, threshold).components().dropna()
    id_counts = components.groupBy("doc_id", "component_id").count()
    id_counts = materialize(id_counts.filter("doc_id != component_id OR count > 1"))
    duplicate_ids = id_counts.filter("doc_id = component_id").select("doc_id")
    unique_docs = exclude_ids(docs, id_counts)
    if duplicate_ids.isEmpty():
        return unique_docs
    candidates = filter_candidate_matches(docs, duplicate_ids).select(
        "doc_id", struct("*").alias("row")
    )
    first_row = min_by("row", to_json("row")).alias("row")
    return unique_docs.union(
        candidates.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _deduplicate_rows(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would skew one task and be verified pairwise.

    Texts with a unique id bypass the shuffle.
    """
    duplicate_ids = materialize(ids.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return texts
    deduplicated = materialize(
        filter_candidate_matches(texts, duplicate_ids).distinct()
    )
    return filter_definite_non_matches(texts, duplicate_ids).union(deduplicated)


def _compute_profiles(
    texts: DataFrame, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    """Compute the size, 128-bit digest and parity bitmaps of each row's shingle set."""

    def profile_block(block: pa.Array) -> pa.Array:
        tokens, offsets = shingle_sets(block, shingle_words)
        digest_halves = [
            group_sums(splitmix64_mix(values), offsets, np.uint64).view(np.int64)
            for values in (tokens, ~tokens)
        ]
        digest = pa.StructArray.from_arrays(digest_halves, ["low", "high"])
        fields = [pa.array(np.diff(offsets)), digest, scheme.parities(tokens, offsets)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "levels"])

    profiles = texts.select(
        "doc_id", map_texts("text", profile_block, _PROFILE_SCHEMA).alias("profile")
    )
    return profiles.select("doc_id", "profile.*")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, scheme: PrefixScheme, n_cells: int
) -> DataFrame:
    """Return one row per document and signature, with the document's rare token count."""

    def count_tokens(counters: np.ndarray, block: pa.Array) -> None:
        np.add.at(
            counters,
            (shingle_sets(block, shingle_words)[0] % n_cells).view(np.int64),
            1,
        )

    cell_grades = frequency_grades(aggregate_counters(texts, n_cells, count_tokens))

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                tokens, offsets = shingle_sets(batch["text"][block], shingle_words)
                grades = cell_grades[tokens % n_cells]
                doc_indices, signatures, misses = scheme.signatures(
                    tokens, offsets, grades
                )
                yield pa.record_batch(
                    {
                        "signature": signatures,
                        "doc_id": batch["doc_id"][block].take(doc_indices),
                        "n_rare": group_sums(grades == 0, offsets)[doc_indices],
                        "misses": misses,
                    }
                )

    return texts.mapInArrow(
        generate_signatures, "signature long, doc_id long, n_rare long, misses long"
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return each candidate group's members, with their minimum ``misses`` across its buckets.

    A bucket's leader is the member with the fewest rare tokens, which in a cluster of
    near-duplicates is the least edited one. The sketch bounds the size of rare-token buckets, so
    a window is safe for them. Other buckets are unbounded, so they are salted in the window and
    their leaders are found by aggregation.
    """
    is_frequent = col("signature").bitwiseAND(FREQUENT_BIT) != 0
    salt = when(is_frequent, col("doc_id"))
    bucket_window = Window.partitionBy("signature", salt).orderBy("n_rare", "doc_id")
    with_leader = signatures.withColumns(
        {
            "leader": first("doc_id").over(bucket_window),
            "next": lead("doc_id").over(bucket_window),
        }
    )
    candidates = materialize(
        with_leader.filter(
            is_frequent | expr("leader != doc_id OR next IS NOT NULL")
        ).drop("next")
    )

    frequent_rows = candidates.filter(is_frequent).drop("leader")
    leaders = frequent_rows.groupBy("signature").agg(
        F.min(struct("n_rare", "doc_id"))["doc_id"].alias("leader"),
        count("*").alias("size"),
    )
    frequent_rows = frequent_rows.join(
        materialize(leaders.filter("size > 1").drop("size")), "signature"
    )
    level = col("signature").bitwiseAND(LEVEL_MASK).alias("level")
    members = (
        candidates.filter(~is_frequent)
        .unionByName(frequent_rows)
        .groupBy("leader", level, "doc_id")
    )
    return members.agg(F.min("misses").alias("misses"))


def _member_struct(name: str, *extra_cols: str) -> Column:
    return struct("doc_id", "n_shingles", "misses", "parity", *extra_cols).alias(name)


def _parity_distance() -> Column:
    word_distances = zip_with(
        "a.parity", "b.parity", lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    return aggregate(word_distances, lit(0), lambda acc, x: acc + x)


def _shingle_overlap(left_col: str, right_col: str, shingle_words: int) -> Column:
    """Compute the number of shingles two texts share and the ``total`` of their set sizes."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in iter_block_slices(texts):
            tokens, offsets = shingle_sets(texts[block], shingle_words)
            yield from np.split(tokens, offsets[1:-1])

    @arrow_udf("overlap long, total long")
    def shingle_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        counts = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in zip(
                iter_shingle_sets(left_texts),
                iter_shingle_sets(right_texts),
                strict=True,
            )
        ]
        return pa.array(counts, pa.struct({"overlap": pa.int64(), "total": pa.int64()}))

    return shingle_overlap(left_col, right_col)
