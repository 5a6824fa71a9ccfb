"""Predefined queries that take ``(spark, data_dir)`` and run each operator on a full corpus.

``data_dir`` contains ``documents.parquet`` (doc_id, text, source, ...) and ``labels.parquet``
(doc_id, quality, toxic), which holds 0/1 labels for a subset of the documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2

from touchline.llm import bpe
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.labels import Fold, sample_labelled_examples
from touchline.llm.mixing import assign_cyclic_weights, plan_mix
from touchline.llm.quality_classifier import fit_quality
from touchline.llm.quality_rules import apply_quality_rules, fit_quality_rules
from touchline.llm.random_indexing import learn_word_vectors
from touchline.llm.sharding import shard_rows
from touchline.llm.text import text_or_empty, word_count
from touchline.llm.token_counts import count_tokens
from touchline.llm.toxicity import fit_toxicity_model
from touchline.llm.vocabulary import Vocabulary, get_tokenizer_path
from touchline.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 512

# Folds whose labels are excluded from training so they can be used for model evaluation.
HELD_OUT_FOLDS = {
    "toxic": Fold(n_folds=3, remainder=1),
    "quality": Fold(n_folds=5, remainder=0),
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read(spark, data_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, weighting sources 5, 2, 1, 5, ... in name order."""
    docs = read(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), "size"
    )
    n_sampled = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled,
        "document.source",
        "copies",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count and return positions and text CRCs."""
    sharded_df = shard_rows(
        read(spark, data_dir, "documents").select("doc_id", "text"), n_shards=16
    )
    text_bytes = text_or_empty("text").cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, using a grammar trained on two thirds
    of the labels."""
    docs = read(spark, data_dir, "documents")
    return _predict_labels(
        docs, fit_and_score_toxicity(docs, data_dir), "toxic", TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, using a neural network trained
    on four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    return _predict_labels(docs, quality(docs, data_dir), "quality", QUALITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read(spark, data_dir, "documents")
    flagged_df = apply_quality_rules(
        docs, fit_quality_rules(_load_training_examples(docs, data_dir, "quality"))
    )
    stats = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flagged_df.select(
        "doc_id",
        *(f"statistics.{name}" for name in stats),
        "base_failed",
        "kept",
        "rejected_by",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and digests of its ids and decoded text."""
    return encode_with_digests(read(spark, data_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those over the context limit."""
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    counts_df = count_tokens(read(spark, data_dir, "documents"), vocabulary)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def fit_and_score_toxicity(docs: DataFrame, data_dir: str) -> Column:
    """Fit a toxicity model on the labelled documents and return a score column for ``text``."""
    return fit_toxicity_model(_load_training_examples(docs, data_dir, "toxic")).score(
        "text"
    )


def quality(docs: DataFrame, data_dir: str) -> Column:
    """Score ``text`` quality, fitting word vectors on all docs and a model on the labelled ones."""
    return fit_quality(
        _load_training_examples(docs, data_dir, "quality"), learn_word_vectors(docs)
    ).score("text")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return packed word-level BPE ``ids`` with SHA-256 digests of the ids and decoded text."""
    encoded_df = bpe.round_trip(
        docs, Vocabulary(get_tokenizer_path("word_bpe_49k.json"))
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests, "ids")


def _load_training_examples(
    docs: DataFrame, data_dir: str, label_col: str
) -> DataFrame:
    labels_df = read(docs.sparkSession, data_dir, "labels")
    return sample_labelled_examples(
        docs, labels_df.filter(~HELD_OUT_FOLDS[label_col].holds()), label_col
    )


def _predict_labels(
    docs: DataFrame, score: Column, label_col: str, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id",
        HELD_OUT_FOLDS[label_col].holds().alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
