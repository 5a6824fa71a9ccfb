"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in plain Spark SQL.

Every n-gram of ``gram`` tokens is hashed, and the minimum of every ``window`` consecutive hashes is
kept with its position. Two texts that share ``gram + window - 1`` consecutive tokens at any position
are therefore guaranteed to share a hash, while sequences shorter than ``gram`` never match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_position,
    array_union,
    bitwise_not,
    ceil,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    positive,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from touchline.functions.columns import ColumnOrName, as_column
from touchline.llm.text import WORD_PATTERN, text_or_empty

CHARACTER = r"(?s)."

# Appending to an array copies it, so a text is split into chunks of this many n-grams and the
# rolling hash advances through all chunks at once.
_STRETCH = 16


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints texts tokenized by the regex ``token``, e.g. ``WORD_PATTERN`` or ``CHARACTER``."""

    gram: int = 5
    window: int = 4
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError(
                "need 1 to 63 tokens per gram and at least one gram per window"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return a text's selected n-grams in order, each as the zero-based ``position`` of its
        first token and its ``hash``.

        Ties within a window go to the rightmost hash. A text shorter than an n-gram counts as one
        n-gram, and a text shorter than a window as one window. A null text, or one without tokens,
        has an empty fingerprint.
        """
        tokens = regexp_extract_all(text_or_empty(text), lit(self.token), 0)
        token_hashes = transform(tokens, lambda token: xxhash64(token))
        return _let(_let(token_hashes, self._gram_hashes), self._select)

    def with_fingerprints(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from ``text``."""
        return docs_df.withColumn("fingerprint", self.fingerprint("text"))

    def _gram_hashes(self, token_hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash: rotate, remove one token and add the next."""
        n_grams = _count_windows(token_hashes, self.gram)

        def init_hash(chunk_index: Column) -> Column:
            ngram = F.slice(token_hashes, chunk_index * _STRETCH + 1, self.gram)
            return aggregate(ngram, lit(0).cast("long"), _update_hash)

        def append_step(hashes_by_step: Column, step: Column) -> Column:
            def roll_hash(hashed: Column, chunk_index: Column) -> Column:
                outgoing = get(token_hashes, chunk_index * _STRETCH + step)
                incoming = get(token_hashes, chunk_index * _STRETCH + step + self.gram)
                return _update_hash(hashed, incoming).bitwiseXOR(
                    _rotate_left(outgoing, self.gram)
                )

            return concat(
                hashes_by_step, array(transform(get(hashes_by_step, step), roll_hash))
            )

        def flatten_in_text_order(hashes_by_step: Column) -> Column:
            def get_chunk_hashes(chunk_index: Column) -> Column:
                return transform(
                    hashes_by_step, lambda hashes: get(hashes, chunk_index)
                )

            return F.slice(
                flatten(transform(chunk_indices, get_chunk_hashes)), 1, n_grams
            )

        chunk_indices = _indexes(ceil(n_grams / _STRETCH).cast("int"))
        initial_hashes = array(transform(chunk_indices, init_hash))
        return _let(
            aggregate(lit([*range(_STRETCH - 1)]), initial_hashes, append_step),
            flatten_in_text_order,
        )

    def _select(self, hashes: Column) -> Column:
        """Select a window's minimum only if it has changed or equals the window's last hash."""

        def select_minima(minima: Column) -> Column:
            def is_new_minimum(start: Column) -> Column:
                min_hash = get(minima, start)
                last_hash = get(hashes, start + (self.window - 1))
                return ~min_hash.eqNullSafe(get(minima, start - 1)) | (
                    min_hash == last_hash
                )

            def find_rightmost_min(start: Column) -> Column:
                reversed_window = reverse(F.slice(hashes, start + 1, self.window))
                end = least(start + self.window, size(hashes))
                min_hash = get(minima, start)
                position = end - array_position(reversed_window, min_hash).cast("int")
                return struct(position.alias("position"), min_hash.alias("hash"))

            return transform(
                F.filter(_indexes(_count_windows(hashes, self.window)), is_new_minimum),
                find_rightmost_min,
            )

        return _let(_sliding_min(hashes, self.window), select_minima)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes, or 1 if both are empty."""
    hashes = as_column(left)["hash"], as_column(right)["hash"]
    similarity = try_divide(size(array_intersect(*hashes)), size(array_union(*hashes)))
    return coalesce(similarity, lit(1.0))


def find_shared_ngrams(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the first ``left_position`` and ``right_position`` of every hash that occurs in both
    fingerprints, ordered by position in the left text."""

    def to_entries(
        fingerprint: ColumnOrName, encode_position: Callable[[Column], Column]
    ) -> Column:
        def to_entry(ngram: Column) -> Column:
            return struct(
                ngram["hash"].alias("hash"),
                encode_position(ngram["position"]).alias("place"),
            )

        return transform(fingerprint, to_entry)

    def match_adjacent(entry: Column, next_entry: Column) -> Column:
        is_match = (
            (entry["hash"] == next_entry["hash"])
            & (entry["place"] < 0)
            & (next_entry["place"] >= 0)
        )
        left_pos = bitwise_not(entry["place"])
        right_pos = next_entry["place"]
        return when(
            is_match,
            struct(left_pos.alias("left_position"), right_pos.alias("right_position")),
        )

    def find_matches(entries: Column) -> Column:
        return array_compact(
            zip_with(entries, F.slice(entries, 2, size(entries)), match_adjacent)
        )

    # Encode left positions as negatives so a hash's first occurrences on both sides sort together.
    sorted_entries = sort_array(
        concat(to_entries(left, bitwise_not), to_entries(right, positive))
    )
    return sort_array(_let(sorted_entries, find_matches))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_windows(values: Column, width: int) -> Column:
    """Count the sliding windows of size ``width``. A shorter, non-empty array counts as one."""
    return greatest(size(values) - (width - 1), least(size(values), lit(1)))


def _sliding_min(values: Column, width: int) -> Column:
    """Return the minimum of the window starting at each index, using two half-width windows."""
    if width == 1:
        return values

    def merge_halves(half_minima: Column) -> Column:
        shifted = F.slice(half_minima, width // 2 + 1, size(half_minima))
        return zip_with(half_minima, shifted, lambda a, b: when(b < a, b).otherwise(a))

    return _let(_sliding_min(values, width - width // 2), merge_halves)


def _indexes(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _update_hash(hashed: Column, token: Column) -> Column:
    return _rotate_left(hashed, 1).bitwiseXOR(token)
