import math
import random
from collections import Counter

import pytest

from regsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import make_edge_case_rows, documents, words


def brute_force_substring_dedup(rows, length):
    tokenized = [
        (math.inf if doc_id is None else doc_id, words(text)) for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, tokens in sorted(tokenized):
        for start in range(len(tokens) - length + 1):
            min_ranks.setdefault(tuple(tokens[start : start + length]), rank)
    for (doc_id, _), (rank, tokens) in zip(rows, tokenized):
        starts = [
            i
            for i in range(len(tokens) - length + 1)
            if min_ranks[tuple(tokens[i : i + length])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def outcome(result):
    return Counter(
        map(
            tuple,
            result.select("doc_id", "n_words", "n_removed", "kept_text").collect(),
        )
    )


@pytest.mark.parametrize("options", [{}, {"lot_bytes": 3000}])
def test_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = make_edge_case_rows()
    assert outcome(
        remove_repeated_passages(documents(spark, rows), **options)
    ) == Counter(brute_force_substring_dedup(rows, 13))


@pytest.mark.parametrize("length", [2, 8, 13])
def test_matches_brute_force_on_two_word_vocabulary(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "b"], k=rng.randrange(70))))
        for doc_id in range(80)
    ]
    result = remove_repeated_passages(documents(spark, rows), length, lot_bytes=1000)
    assert outcome(result) == Counter(brute_force_substring_dedup(rows, length))
    doc_words = {doc_id: words(text) for doc_id, text in rows}
    for row in result.collect():
        for start, stop, source_id, source_start in row.repeats:
            assert (
                doc_words[row.doc_id][start:stop]
                == doc_words[source_id][source_start : source_start + stop - start]
            )


def test_finds_maximal_repeated_passage_at_every_alignment(spark):
    source = [f"w{i}" for i in range(400)]
    rows = [
        (0, " ".join(source)),
        (20, " ".join(source[300:312])),
        (21, " ".join(["x", "y", *source[320:377], "z"])),
    ]
    rows += [
        (shift + 1, " ".join(["x", *source[shift * 29 : shift * 29 + 13]]))
        for shift in range(7)
    ]
    repeats = {
        row.doc_id: row.repeats
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    shifted_repeats = {shift + 1: [(1, 14, 0, shift * 29)] for shift in range(7)}
    assert repeats == {0: [], 20: [], 21: [(2, 59, 0, 320)], **shifted_repeats}
