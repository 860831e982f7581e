import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from regsift.llm import bwt
from regsift.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import make_edge_case_rows, documents


def brute_force_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


def outcome(result):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result.collect()
    )


@pytest.mark.parametrize("depth", [5, 15, 65])
def test_bwt_merge_matches_brute_force_suffix_and_lcp_arrays(depth):
    rng = random.Random(depth)
    shared = bytes(rng.choices(b"ab", k=90))
    shard_specs = [(1, 0), (40, 1), (3, 2), (99, 0)]
    shards = [
        bytes(rng.choices(b"ab", k=size)) + shared * n_copies
        for size, n_copies in shard_specs
    ]
    prefixes = [
        (shard * (depth + 1))[start : start + depth]
        for shard in shards
        for start in range(len(shard))
    ]
    suffix_array, lcp = bwt.merge(
        [bwt.compute_bwt(np.frombuffer(shard, np.uint8), depth) for shard in shards],
        depth,
    )
    assert sorted(suffix_array) == list(range(len(prefixes)))
    ordered = [prefixes[suffix] for suffix in suffix_array]
    assert ordered == sorted(prefixes)
    lengths = range(0, depth + 1, bwt.SYMBOL_BYTES)
    assert list(lcp[1:]) == [
        max(n for n in lengths if a[:n] == b[:n]) for a, b in zip(ordered, ordered[1:])
    ]


@pytest.mark.parametrize(
    "options", [{}, {"lot_bytes": 3000}, {"lot_bytes": 20_000, "crowd": 3}]
)
def test_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = make_edge_case_rows()
    assert outcome(remove_repeated_bytes(documents(spark, rows), **options)) == Counter(
        brute_force_suffix_dedup(rows, 200)
    )


@pytest.mark.parametrize("length", [2, 13, 21])
def test_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", [3, 1], k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    result = remove_repeated_bytes(
        documents(spark, rows), length, crowd=6, lot_bytes=1000
    )
    assert outcome(result) == Counter(brute_force_suffix_dedup(rows, length))


def test_keeps_repeat_one_byte_below_min_length(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=400))
    rows = [
        (1, f"<{text[:200]}>"),
        (2, f"[{text[:200]}]"),
        (3, f"<{text[201:]}>"),
        (4, f"[{text[201:]}]"),
    ]
    spans = {
        row.doc_id: row.removed_spans
        for row in remove_repeated_bytes(documents(spark, rows)).collect()
    }
    assert spans == {1: [(1, 201)], 2: [(1, 201)], 3: [], 4: []}


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = documents(spark, [(1, "xé0123456789ä!"), (2, "yĩ0123456789ö?")])
    byte_level = remove_repeated_bytes(docs, 10)
    assert {bytes(row.kept_bytes) for row in byte_level.collect()} == {
        b"x\xc3\xa4!",
        b"y\xc4\xb6?",
    }
    char_aligned = remove_repeated_bytes(docs, 10, whole_characters=True)
    assert {bytes(row.kept_bytes) for row in char_aligned.collect()} == {b"x!", b"y?"}


def test_detects_repeats_within_long_periodic_text(spark):
    docs = documents(
        spark,
        [(1, f"<{'a' * 300_000}>"), (2, f"<{'word ' * 100_000}>"), (3, "b" * 200)],
    )
    spans = {
        row.doc_id: row.removed_spans for row in remove_repeated_bytes(docs).collect()
    }
    assert spans == {1: [(1, 300_001)], 2: [(1, 500_001)], 3: []}
