"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The patterns are fixed. Labelled examples are used to learn an insult lexicon, in any language, and
to calibrate the mapping from matched weight and text length to a toxicity probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, min_by, substring, when

from touchline.functions.columns import ColumnOrName
from touchline.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    splitmix64_mix,
    dictionary_encode,
    sizes_to_group_ids,
    run_start_mask,
)
from touchline.llm.network import sigmoid
from touchline.llm.shingles import shingle_sets
from touchline.llm.text import iter_block_slices, map_texts
from touchline.llm.toxicity_grammar import Grammar, tokenize_words
from touchline.sources.scratch import materialize

# To count as an insult, a word needs a minimum log-likelihood ratio (its own toxic rate against the
# base rate of all words), and its rate must close a minimum fraction of the gap from base rate to 1.
_MIN_EVIDENCE = 9.0
_MIN_LIFT = 0.7
_STEM_LENGTHS = (7, 6, 5, 4)
_MIN_WORDS_PER_STEM = 3

# Priors for the intercept and the two feature coefficients.
_PRIOR_COEFFICIENTS = (-5.0, 2.0, 2.0)
_PRIOR_STRENGTH = 0.5
_SMOOTHING_WORDS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar plus a logistic model over the total weight and density of its matches."""

    grammar: Grammar
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the same
        low score as any other text with no matches."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(_features(self.grammar, texts) @ self.coefficients))

        return map_texts(text, predict_proba, "double")

    def matched_clauses(self, text: ColumnOrName) -> Column:
        """Explain a score by returning each matched ``clause`` (lowercased) and its ``weight``."""

        def extract_clauses(texts: pa.Array) -> pa.Array:
            matches = self.grammar.match(texts)
            fields = [
                pa.array(matches.spelled(), pa.string()),
                pa.array(matches.weight),
            ]
            offsets = sizes_to_offsets(np.bincount(matches.text, minlength=len(texts)))
            return to_list_array(
                pa.StructArray.from_arrays(fields, ["clause", "weight"]), offsets
            )

        return map_texts(
            text, extract_clauses, "array<struct<clause string, weight double>>"
        )


def fit_toxicity_model(
    examples: DataFrame, known_insults: Sequence[str] = (), max_entries: int = 20_000
) -> ToxicityModel:
    """Fit the insult lexicon and calibration on the bounded output of ``sample_labelled_examples``.

    The lexicon contains ``known_insults``, up to ``max_entries`` words with the strongest evidence,
    and up to ``max_entries`` stems of each length. With no examples, the model detects only threats
    and ``known_insults``.
    """
    examples = materialize(_drop_near_duplicates(examples))
    words, stems = _learn_insult_lexicon(
        materialize(_count_word_usage(examples)), max_entries
    )
    grammar = Grammar((*(word.lower() for word in known_insults), *words), tuple(stems))

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(_features(grammar, texts).tolist())

    features_df = examples.select(
        "doc_id",
        "label",
        map_texts("text", extract_features, "array<double>").alias("x"),
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = np.array(table["x"].to_pylist()).reshape(-1, len(_PRIOR_COEFFICIENTS))
    return ToxicityModel(grammar, _calibrate(features, table["label"].to_numpy()))


def _features(grammar: Grammar, texts: pa.Array) -> np.ndarray:
    matches = grammar.match(texts)
    total_weight = np.bincount(matches.text, matches.weight, len(texts))
    density = 100 * total_weight / (matches.words.counts + _SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularised towards the prior, using clipped Newton steps."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        p = sigmoid(features @ coefficients)
        gradient = features.T @ (p - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * p * (1 - p)) @ features + _PRIOR_STRENGTH * np.eye(
            len(_PRIOR_COEFFICIENTS)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates using MinHash. Otherwise, every rare word in a heavily duplicated toxic
    text would look like an insult."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        tokens, offsets = shingle_sets(texts, 4)
        has_shingles = np.diff(offsets) > 0
        minhashes = np.zeros(len(texts), np.int64)
        minhashes[has_shingles] = np.minimum.reduceat(
            splitmix64_mix(tokens).view(np.int64), offsets[:-1][has_shingles]
        )
        return pa.array(minhashes)

    hashed_df = examples.withColumn(
        "family", map_texts("text", compute_minhash, "long")
    )
    first_doc_aggs = F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias(
        "text"
    )
    return hashed_df.groupBy("family", "label").agg(*first_doc_aggs)


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Return each word's document frequency in all examples (``n``) and toxic ones (``toxic``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], max_bytes=1 << 22):
                words = tokenize_words(batch["text"][block])
                codes, distinct_words = dictionary_encode(words.strings())
                keys = np.sort(sizes_to_group_ids(words.counts) << 32 | codes)
                text_idx, word_idx = np.divmod(keys[run_start_mask(keys)], 1 << 32)
                is_toxic = batch["label"][block].to_numpy()[text_idx] == 1
                n, n_toxic = (
                    np.bincount(idx, minlength=len(distinct_words))
                    for idx in (word_idx, word_idx[is_toxic])
                )
                yield pa.record_batch(
                    {
                        "entry": distinct_words.cast(pa.string()),
                        "n": n,
                        "toxic": n_toxic,
                    }
                )

    counts_df = examples.select("text", "label").mapInArrow(
        count_words, "entry string, n long, toxic long"
    )
    return counts_df.groupBy("entry").agg(*_usage_aggregates())


def _usage_aggregates() -> tuple[Column, Column]:
    return F.sum("n").alias("n"), F.sum("toxic").alias("toxic")


def _learn_insult_lexicon(
    usage_df: DataFrame, max_entries: int
) -> tuple[list[str], list[str]]:
    """Select words, then stems (longest first), that are strongly associated with toxic texts.

    Stems capture inflections that are too rare to score individually. A stem is scored only on
    words not covered by an earlier entry, so a single insult cannot promote a stem that also
    matches harmless words.
    """
    total_count, total_toxic = usage_df.agg(*_usage_aggregates()).first()
    if not total_toxic or total_toxic == total_count:
        return [], []
    base_rate = total_toxic / total_count
    n = col("n")
    n_toxic = col("toxic")

    def llr_term(count: Column, expected_rate: float) -> Column:
        return count * log(greatest(count, lit(1)) / (n * expected_rate))

    log_likelihood_ratio = llr_term(n_toxic, base_rate) + llr_term(
        n - n_toxic, 1 - base_rate
    )
    is_insult = (log_likelihood_ratio >= _MIN_EVIDENCE) & (
        n_toxic / n >= base_rate + _MIN_LIFT * (1 - base_rate)
    )

    def select_top_entries(entries_df: DataFrame) -> list[str]:
        ranked_df = entries_df.filter(is_insult).orderBy(
            log_likelihood_ratio.desc(), "entry"
        )
        return [row.entry for row in ranked_df.take(max_entries)]

    words = select_top_entries(usage_df)
    stems = []
    uncovered_df = usage_df.filter(~is_insult)
    for length in _STEM_LENGTHS:
        stem = when(F.length("entry") > length, substring("entry", 1, length))
        stem_counts_df = uncovered_df.groupBy(stem.alias("entry")).agg(
            *_usage_aggregates(), F.count("*").alias("size")
        )
        new_stems = select_top_entries(
            stem_counts_df.dropna().filter(col("size") >= _MIN_WORDS_PER_STEM)
        )
        uncovered_df = uncovered_df.filter(stem.isNull() | ~stem.isin(new_stems))
        stems += new_stems
    return words, stems
