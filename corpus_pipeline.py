"""Five-stage ``touchline.llm`` pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels.parquet``. All stages except the last preserve their input columns. Null text is treated
as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import queries
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from touchline.llm.text import word_count
from touchline.sources.scratch import ScratchTableManager


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Texts with no words are kept."""
    return docs.filter(
        queries.fit_and_score_toxicity(docs, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return docs.filter(queries.quality(docs, sf_dir) >= queries.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows so each source, including null, matches its weight."""
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return apply_mix_plan(plan_mix(docs, weights, word_count("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ``ids``, with digests of the ids and the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``, each written as Parquet and read by the next."""
    docs = queries.read(spark, sf_dir, "documents")
    scratch_tables = ScratchTableManager()
    for _, stage in STAGES:
        docs = scratch_tables.replace("documents", stage(spark, docs, sf_dir))
    return docs
