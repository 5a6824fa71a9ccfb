"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no\xa0break and\x1cother\x85spaces",
    "nul\0inside 😀 é é ΟΔΟΣ İ 漢字",
    "same same same same same same same same same same same same",
    "x" * 3000,
]

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row size count label origin part word bits marked draw stripe copies left n document a.b"
).split() + ["with space"]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    syllables = ["ka", "lo", "mi", "nur", "sel", "ta", "vo", "wen", "é", "ß"]

    def generate_word() -> str:
        rank = int(vocabulary ** rng.random())
        return "".join(syllables[int(digit)] for digit in str(rank))

    return " ".join(
        generate_word() + rng.choice(["."] + [""] * 11) for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Create a near-duplicate by randomly replacing, deleting or inserting words."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_words = [f"w{rng.randrange(10**6)}"]
        words[pos : pos + 1] = rng.choice(
            [new_words, words[pos : pos + 1] + new_words, []]
        )
        words = words or new_words
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: Sequence[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of non-empty sets that meets the threshold."""
    min_similarity = Fraction(str(threshold))
    similar_pairs = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and b and min_similarity * max(len(a), len(b)) <= min(len(a), len(b)):
            if (similarity := Fraction(len(a & b), len(a | b))) >= min_similarity:
                similar_pairs[i, j] = float(similarity)
    return similar_pairs


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
