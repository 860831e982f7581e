"""The insults and sentences here are made up for the tests."""

import random

import pyarrow as pa
import pytest

from regsift.llm import lexicon
from regsift.llm.toxicity import ToxicityModel, score_toxicity
from regsift.llm.toxicity_training import train_toxicity
from tests.llm.support import documents, random_text
from tests.support import make_df, levenshtein, add_typos

TOXIC_WORDS = ("zork", "wuzzock", "quaxwhiffle")


@pytest.mark.parametrize("remembered", [10, 100_000])
def test_levenshtein_automata_match_brute_force(monkeypatch, remembered):
    monkeypatch.setattr(lexicon, "REMEMBERED_STATES", remembered)
    rng = random.Random(9)
    terms = ["".join(rng.choices("abcé", k=rng.randint(2, 11))) for _ in range(25)]
    matcher = lexicon.Lexicon(terms)
    allowed_edits = lexicon.allowed_edits
    for _ in range(3):
        words = [
            "",
            *[
                add_typos(rng, rng.choice(terms), rng.randint(0, 4), "abcéz🙂")
                for _ in range(400)
            ],
        ]
        distances = [
            [
                n
                for term in terms
                if (n := levenshtein(word, term)) <= allowed_edits(term)
            ]
            for word in words
        ]
        assert matcher.edits(pa.array(words)).tolist() == [
            min(edits, default=lexicon.NO_MATCH) for edits in distances
        ]


def test_context_distinguishes_quotation_from_abuse(spark):
    texts = {
        "plain": "What a Wuzzock!",
        "addressed": "You are a wuzzock.",
        "misspelled": "What a kwaxwhiffle you are.",
        "after a quote": '"Good day," what a wuzzock, "good night".',
        "stray quote": 'A 12" nail, what a wuzzock',
        "quoted": 'The sign read "what a wuzzock", sadly.',
        "reported": "The term wuzzock is rude.",
        "lookalike": "What a wuzzocks",
        "short": "What a fork",
        "empty": "",
        "null": None,
    }
    docs = make_df(spark, list(texts.items()), "doc_id string, text string").coalesce(1)
    scores = {
        row.doc_id: row.score
        for row in score_toxicity(
            docs, ToxicityModel(TOXIC_WORDS, ("wuzzocks",))
        ).collect()
    }
    assert {name for name in texts if scores[name] > scores["empty"]} == set(
        list(texts)[:5]
    )
    assert scores["addressed"] > scores["misspelled"] > 0.5 > scores["quoted"] > 0


def test_context_does_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, 'you said "so'), (2, "wuzzock"), (3, 'zork" you')]
    ).coalesce(1)
    assert score_toxicity(docs, ToxicityModel(TOXIC_WORDS)).collect()[1].evidence == (
        1,
        0,
        0,
        0,
        0,
        1,
    )


def test_saved_model_round_trips_and_normalizes_manually_added_terms(spark, tmp_path):
    model = ToxicityModel(
        ("zörk", "wuzzock"), weights=(5.0, 4.0, 0.5, 2.0, 1.0, -0.25), bias=-2.5
    )
    path = tmp_path / "model.json"
    model.save(spark, str(path))
    assert ToxicityModel.load(spark, str(path)) == model
    edited_path = tmp_path / "amended.json"
    edited_path.write_bytes(
        path.read_bytes().replace(b'"wuzzock"', b'"wuzzock", "Quaxwhiffle!", "?"')
    )
    assert ToxicityModel.load(spark, str(edited_path)).terms == (
        "zörk",
        "wuzzock",
        "quaxwhiffle",
    )


def test_trained_model_detects_unseen_misspellings(spark):
    rng = random.Random(10)

    def make_text(is_toxic, edits=0):
        insults = [
            add_typos(rng, rng.choice(TOXIC_WORDS[1:]), edits, "xy0")
            for _ in range(3 * is_toxic)
        ]
        return " ".join(
            f"{random_text(rng, rng.randint(5, 40))} {insult}"
            for insult in [*insults, "", "", ""][:3]
        )

    duplicate_text = make_text(True)
    rows = [(i, make_text(i % 8 == 0)) for i in range(400)] + [
        (400 + 8 * i, duplicate_text) for i in range(20)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (8, 0),
        (9999, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (None, None)])
    model = train_toxicity(docs, make_df(spark, labels, "doc_id long, toxic int"))
    assert set(TOXIC_WORDS[1:]) <= set(model.terms) and len(model.terms) < 10
    unseen_docs = documents(
        spark, [(doc_id, make_text(doc_id % 2, edits=1)) for doc_id in range(100)]
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in score_toxicity(unseen_docs, model).collect()
    )
