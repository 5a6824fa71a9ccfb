"""Holdout folds and bounded sampling of labelled examples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, when, xxhash64

from touchline.llm.id_filter import filter_candidate_matches
from touchline.llm.text import select_id_and_text
from touchline.sources.scratch import materialize

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class Fold:
    """The documents whose id, cast to string, has a CRC-32 of ``remainder`` modulo ``n_folds``."""

    n_folds: int
    remainder: int

    def holds(self) -> Column:
        """Check whether a row belongs to the fold. False for a null id."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.n_folds).eqNullSafe(self.remainder)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a uniform sample of the labelled documents.

    Documents and labels are deduplicated by id. A document counts as labelled only if its
    non-null values in ``label_col`` are all 0 or all 1. The sample does not depend on how the
    inputs are partitioned.
    """
    label_value = col(label_col).cast("int")
    consistent_label = when(
        F.min(label_value) == F.max(label_value), F.min(label_value)
    ).alias("label")
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        consistent_label
    )
    texts = select_id_and_text(docs)
    doc_labels = materialize(
        doc_labels.filter("label IN (0, 1)").join(texts, "doc_id", "semi")
    )

    # Downsample first to keep the sort small. This still leaves far more rows than the limit.
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * max_examples + 100
    )
    sampled_labels = materialize(
        candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    candidate_texts = (
        filter_candidate_matches(texts, sampled_labels)
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    return candidate_texts.join(sampled_labels, "doc_id")
