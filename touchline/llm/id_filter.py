"""Filter documents by id without shuffling the text of non-matching rows.

The ids are hashed into a fixed-size bitset (a single-hash Bloom filter), which is broadcast. Only
rows whose bit is set reach the exact join. With very many ids the filter saturates and prunes
fewer rows, but the results are unaffected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Maximum number of rows in the broadcast table. Each holds a word index and a 64-bit word.
_SET_WORDS = 1 << 20


def filter_candidate_matches(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``ids``, plus possible false positives."""
    return _flag_candidates(docs, ids).filter("marked").select("row.*")


def filter_definite_non_matches(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that ``filter_candidate_matches`` excludes."""
    return _flag_candidates(docs, ids).filter("NOT marked").select("row.*")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``doc_id`` is null or not in ``ids``. Scans inputs twice."""
    flagged = _flag_candidates(docs, ids)
    excluded_ids = ids.select(col("doc_id").alias("unwanted"))
    # Use an outer join because Catalyst would push an anti join below the bitset filter.
    candidates = flagged.filter("marked").join(
        excluded_ids, expr("row.doc_id = unwanted"), "left"
    )
    false_positives = candidates.filter(col("unwanted").isNull())
    return (
        flagged.filter(~col("marked"))
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def _flag_candidates(docs: DataFrame, ids: DataFrame) -> DataFrame:
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(id_hash, lit(_SET_WORDS)).alias("word")
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitset = ids.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    rows = docs.select(struct("*").alias("row"), word_index, bit_mask.alias("bit"))
    is_set = coalesce("bits", lit(0)).bitwiseAND(col("bit")) != 0
    return rows.join(broadcast(bitset), "word", "left").select(
        "row", is_set.alias("marked")
    )
