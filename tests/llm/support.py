"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, num_words):
    """Generate random pseudo-words separated by spaces, punctuation and line breaks."""
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "en",
        "fa",
        "gi",
        "ho",
        "lu",
        "mi",
        "nö",
        "pa",
        "ri",
        "st",
        "ta",
        "ve",
    ]
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in random_words
    ).rstrip()


def apply_random_edits(rng, text, num_edits):
    parts = text.split(" ")
    for _ in range(num_edits):
        parts[rng.randrange(len(parts))] = random_text(rng, rng.randint(1, 2))
    return " ".join(parts)


def make_edge_case_rows(seed=1):
    """Build (ID, text) rows with exact and near duplicates, shared passages, nulls, repeated IDs and unusual characters."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    texts = [random_text(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [
        f"{random_text(rng, rng.randint(0, 20))} {passage} {random_text(rng, rng.randint(0, 20))}"
        for _ in range(12)
    ]
    texts += [original] * 3 + [
        apply_random_edits(rng, original, num_edits)
        for num_edits in (1, 1, 1, 2, 3, 8, 20)
    ]
    texts += [
        None,
        "",
        " \t\r\n",
        "one",
        "One TWO",
        "a" * 700,
        "ab " * 150,
        random_text(rng, 20_000),
    ]
    texts += [
        "no\xa0break\u2028here\x0bbut\x0chere\x1c \x00 É",
        "漢字🙂" * 90,
        "\n".join([random_text(rng, 50)] * 3),
    ]
    rng.shuffle(texts)
    duplicate_text = random_text(rng, 80)
    null_id_text = random_text(rng, 80)
    id_edge_cases = [
        (500, duplicate_text),
        (500, duplicate_text),
        (501, random_text(rng, 60)),
        (501, passage),
        (None, null_id_text),
        (None, original),
    ]
    return [
        *enumerate(texts, start=-3),
        *id_edge_cases,
        (None, None),
        (2**62, apply_random_edits(rng, null_id_text, 1)),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from tuples, using a default language and source if both are omitted."""
    return make_df(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        DOCUMENT_SCHEMA,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
