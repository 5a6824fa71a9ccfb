"""Tests for the toxicity grammar and model training. All abusive sentences are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from touchline.llm.toxicity import ToxicityModel, fit_toxicity_model
from touchline.llm.toxicity_grammar import Grammar
from touchline.llm.transducers import Transducer
from touchline.sources.tables import create_small_dataframe

EXAMPLE_SCHEMA = "doc_id bigint, text string, label int"


def test_transducer_composition_chains_output_to_input():
    parity = Transducer(0, lambda state, bit: (state ^ bit, state ^ bit, 0.5))
    rising_edges = Transducer(
        0, lambda prev_bit, bit: (bit, bit, 10.0 * (bit > prev_bit))
    )
    assert (
        parity.then(rising_edges).tabulate(2).weight([1, 1, 0, 1, 0])
        == 5 * 0.5 + 2 * 10
    )


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a dolt", [1]),
        ("You utter DOLT!", [1.5]),
        ("«Dolt»—you know it", [1.5]),
        ("You are not a dolt", [0.25]),
        ("He isn’t a dolt", [0.25]),
        ("Not that it matters at all, dolt", [1]),
        ("She said that, all in all, you are a dolt", [0.25]),
        ("She said so. You dolt; dolt\ndolt", [1.5, 1, 1]),
        ("I'll hurt you", [2]),
        ("Ich werde dich umbringen", [2]),
        ("I will hurt you, dolt", [3.5]),
        ("I will never hurt you", []),
        ("He wrote: I will hurt you", []),
        ("You should kill the process", []),
        ("Did it hurt you?", []),
        ("The doltish oafs and an oaf", [1]),
        ("", []),
    ],
)
def test_clauses_are_weighted_by_pattern(text, weights):
    grammar = Grammar(insults=("dolt",), insult_stems=("oaf",))
    matches = grammar.match(pa.array(["they said not you", text, "you"]))
    assert matches.weight.tolist() == weights
    assert set(matches.text) <= {1}


def toxic(rng: random.Random, text: str) -> str:
    """Randomly insert synthetic insults: two fixed words and a stem with a random suffix."""
    words = text.split(" ")
    for _ in range(2 + len(words) // 50):
        insult = rng.choice(["grobble", "Snarf", f"zunk{rng.randrange(10**4)}"])
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def generate_labelled_texts(seed: int, n_texts: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(n_texts)]
    return [
        (text, 0) if i % 8 else (toxic(rng, text), 1) for i, text in enumerate(texts)
    ]


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    scored_df = with_conflicting_columns(create_documents_df(spark, texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    duplicated_text = toxic(rng, f"{generate_text(rng, 300)} bystander")
    examples = generate_labelled_texts(1, 400) + [
        (make_near_duplicate(rng, duplicated_text, 1), 1) for _ in range(40)
    ]
    rows = [
        (doc_id, *example)
        for doc_id, example in enumerate([*examples, ("", 0), ("", 1)])
    ]
    return fit_toxicity_model(create_small_dataframe(spark, rows, EXAMPLE_SCHEMA))


def test_learns_insults_and_stems_without_overfitting_to_near_duplicates(model):
    assert sorted(model.grammar.insults) == ["grobble", "snarf"]
    assert {stem[:4] for stem in model.grammar.insult_stems} == {"zunk"}


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 400), strict=True)
    flagged = [score >= 0.7 for score in score_texts(spark, model, texts)]
    assert not any(
        flag and not label for flag, label in zip(flagged, labels, strict=True)
    )
    assert sum(flagged) >= 0.95 * sum(labels)


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, model):
    padding = "calm words. " * 100_000
    *benign_scores, trailing_insult_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, padding, padding + "You grobble."]
    )
    assert len(set(benign_scores)) == 1
    assert 0 < benign_scores[0] < min(0.1, trailing_insult_score)


def test_matched_clauses_returns_clause_text_and_weight(spark, model):
    docs = create_documents_df(spark, [None, "Fine day. Déjà vu, you Grobble! Bye"])
    clause_rows = sorted(docs.select("doc_id", model.matched_clauses("text")).collect())
    assert [list(map(tuple, row[1])) for row in clause_rows] == [
        [],
        [("déjà vu, you grobble", 1.5)],
    ]


def test_flags_threats_and_known_insults_without_training_examples(spark):
    model = fit_toxicity_model(
        create_small_dataframe(spark, [], EXAMPLE_SCHEMA), known_insults=["Dolt"]
    )
    texts = ["You dolt", "I will hurt you", "You are not a dolt", "Good morning"]
    assert [score >= 0.7 for score in score_texts(spark, model, texts)] == [
        True,
        True,
        False,
        False,
    ]
