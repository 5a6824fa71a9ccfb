"""A weighted grammar for scoring abusive clauses, composed of five transducers over word tags.

Reported speech and negation mute the words that follow them. The insult and threat transducers
score the rest, and the target transducer adds weight to abuse aimed at a person. So "you idiot"
scores higher than "idiot", while "she said he is an idiot" and "you are not an idiot" score lower.
"""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import dictionary_encode
from touchline.llm.text import Words
from touchline.llm.transducers import Transducer, WeightTable


class Tag(IntEnum):
    """A word's category in the grammar. The last two are only passed between transducers."""

    OTHER = 0
    INSULT = 1
    INTENT = 2
    VIOLENCE = 3
    TARGET = 4
    NEGATION = 5
    REPORTING = 6
    MUTED_INSULT = 7
    ABUSE = 8


# The function words and verbs that the patterns are built from, in English, German, French and
# Spanish. Apostrophes split words, so "t" stands for n't and "ll" for 'll. Insults are learned.
PATTERN_WORDS = {
    Tag.INTENT: "will ll shall gonna going should hope werde werden vais allons voy vamos",
    Tag.VIOLENCE: (
        "kill murder shoot stab strangle hurt punch lynch töten umbringen erschießen"
        " tuer frapper égorger matar golpear apuñalar"
    ),
    Tag.TARGET: "you your yourself him her them du dich dir euch ihn tu te toi vous usted ti",
    Tag.NEGATION: "not t no never nobody nicht kein keine nie pas jamais nunca nadie",
    Tag.REPORTING: (
        "said says told called wrote claimed quoted shouted sagte nannte schrieb"
        " dit traité écrit dijo llamó escribió"
    ),
}

_INSULT_WEIGHT = 1.0
_MUTED_WEIGHT = 0.25
_THREAT_WEIGHT = 2.0
_TARGET_WEIGHT = 0.5
# Number of words for which a negation, an intent or a target stays in scope.
_SCOPE_WORDS = 3

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(b".!?;\n"))


def _mute_tag(tag: int) -> int:
    return {Tag.INSULT: Tag.MUTED_INSULT, Tag.VIOLENCE: Tag.OTHER}.get(tag, tag)


def _update_scope(left: int, renewed: bool) -> int:
    return _SCOPE_WORDS if renewed else max(left - 1, 0)


def _step_reported_speech(reporting: bool, tag: int) -> tuple[bool, int, float]:
    """Mute the rest of the clause after a reporting verb, treating it as reported speech."""
    return reporting or tag == Tag.REPORTING, _mute_tag(tag) if reporting else tag, 0.0


def _step_negation(reach: int, tag: int) -> tuple[int, int, float]:
    """Mute the words within the scope of a negation."""
    return (
        _update_scope(reach, tag == Tag.NEGATION),
        _mute_tag(tag) if reach else tag,
        0.0,
    )


def _step_insult(state: None, tag: int) -> tuple[None, int, float]:
    """Score an insult and retag it as abuse. A muted insult only adds a reduced weight."""
    if tag == Tag.INSULT:
        return state, Tag.ABUSE, _INSULT_WEIGHT
    return state, tag, _MUTED_WEIGHT * (tag == Tag.MUTED_INSULT)


def _step_threat(
    state: tuple[int, int, int], tag: int
) -> tuple[tuple[int, int, int], int, float]:
    """Score a threat: an intent followed by a violent verb and a target in either order."""
    intent_scope, target_scope, violence_scope = state
    has_violent_intent = tag == Tag.VIOLENCE and intent_scope > 0
    if has_violent_intent and target_scope or tag == Tag.TARGET and violence_scope:
        return (0, 0, 0), tag, _THREAT_WEIGHT
    renewed = (
        tag == Tag.INTENT,
        tag == Tag.TARGET and intent_scope > 0,
        has_violent_intent,
    )
    return tuple(map(_update_scope, state, renewed)), tag, 0.0


def _step_target(
    state: tuple[int, int], tag: int
) -> tuple[tuple[int, int], int, float]:
    """Add weight when a target occurs shortly before or after abuse."""
    target_scope, abuse_scope = state
    if tag == Tag.ABUSE and target_scope or tag == Tag.TARGET and abuse_scope:
        return (0, 0), tag, _TARGET_WEIGHT
    return (
        (
            _update_scope(target_scope, tag == Tag.TARGET),
            _update_scope(abuse_scope, tag == Tag.ABUSE),
        ),
        tag,
        0.0,
    )


def build_clause_transducer() -> WeightTable:
    """Compose the five transducers into a single transition table."""
    transducer = Transducer(False, _step_reported_speech).then(
        Transducer(0, _step_negation)
    )
    transducer = transducer.then(Transducer(None, _step_insult)).then(
        Transducer((0, 0, 0), _step_threat)
    )
    return transducer.then(Transducer((0, 0), _step_target)).tabulate(len(Tag))


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and digits."""

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        mask = _IS_WORD_BYTE[data]
        # Common non-ASCII punctuation and symbols are in U+0080-00BF and U+2000-2FFF.
        for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
            mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = (
                False
            )
        return mask

    return Words.of(pc.utf8_lower(texts), is_word_byte)


@dataclass(frozen=True)
class MatchedClauses:
    """Clauses matched by the grammar, each with its text index, span of ``words`` and weight."""

    words: Words
    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    weight: np.ndarray

    def spelled(self) -> list[str]:
        """Return the clauses as lowercase strings."""
        spans = zip(
            self.words.starts[self.first], self.words.ends[self.end - 1], strict=True
        )
        return [self.words.data[start:end].tobytes().decode() for start, end in spans]


class Grammar:
    """The composed transducer, with a lexicon that tags words by exact match or insult stem."""

    def __init__(self, insults: tuple[str, ...], insult_stems: tuple[str, ...] = ()):
        self.insults = insults
        self.insult_stems = insult_stems
        lexicon = dict.fromkeys(insults, Tag.INSULT) | {
            word: tag for tag, words in PATTERN_WORDS.items() for word in words.split()
        }
        self._words = pa.array(list(lexicon), pa.large_string())
        self._tags = np.array([*lexicon.values(), Tag.OTHER], np.uint8)
        self._table = build_clause_transducer()

    def match(self, texts: pa.Array) -> MatchedClauses:
        """Score each clause. Clauses without an insult or violent verb score 0 and are skipped."""
        words = tokenize_words(texts)
        codes, unique_words = dictionary_encode(words.strings())
        tags = self._tag(unique_words.cast(pa.large_string()))[codes]
        clause_offsets = np.append(
            0,
            np.searchsorted(
                words.starts, np.flatnonzero(_IS_CLAUSE_DELIMITER[words.data])
            ),
        )
        triggers = np.flatnonzero((tags == Tag.INSULT) | (tags == Tag.VIOLENCE))
        clause_indices = np.unique(np.searchsorted(clause_offsets, triggers, "right"))
        starts, ends = (
            clause_offsets[clause_indices - 1],
            clause_offsets[clause_indices],
        )
        weights = np.array(
            [
                self._table.weight(tags[start:end].tolist())
                for start, end in zip(starts, ends, strict=True)
            ]
        )
        starts, ends, weights = (
            starts[weights > 0],
            ends[weights > 0],
            weights[weights > 0],
        )
        return MatchedClauses(
            words,
            np.searchsorted(words.bounds, starts, "right") - 1,
            starts,
            ends,
            weights,
        )

    def _tag(self, words: pa.Array) -> np.ndarray:
        tags = self._tags[pc.index_in(words, self._words).fill_null(-1).to_numpy()]
        word_lengths = pc.utf8_length(words).to_numpy()
        for stem_length in set(map(len, self.insult_stems)):
            prefixes = pc.utf8_slice_codeunits(words, 0, stem_length)
            has_stem = np.asarray(
                pc.is_in(prefixes, pa.array(self.insult_stems, pa.large_string()))
            )
            tags[has_stem & (word_lengths > stem_length) & (tags == Tag.OTHER)] = (
                Tag.INSULT
            )
        return tags
