"""Test that rows round-trip unchanged through packed Arrow batches. All strings are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regsift.matching import deletion_keys, parcels
from regsift.matching.edit_join import find_close_pairs
from tests.support import to_multiset, make_df, levenshtein


def test_each_destination_receives_its_rows_from_all_chunks(monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 25)
    rows = np.array(
        [(key - 50, "é\U00020bb7"[: key % 3]) for key in range(100)],
        [("key", "<i8"), ("text", "<U2")],
    )
    chunks = list(parcels.iter_row_chunks(np.array_split(rows, 10)))
    assert [len(chunk) for chunk in chunks] == [30, 30, 30, 10]

    packed = pa.Table.from_batches(
        [parcels.pack(chunk, chunk["key"] % 7) for chunk in chunks]
    )
    for destination in range(7):
        unpacked = parcels.unpack(
            packed.filter(pc.field("destination") == destination), rows.dtype
        )
        assert unpacked.tolist() == rows[rows["key"] % 7 == destination].tolist()


def test_matches_strings_containing_padding_character_in_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 1)
    monkeypatch.setattr(deletion_keys, "KEYS_PER_BATCH", 5)
    texts = sorted(
        {
            prefix + "\0" * count + suffix
            for prefix in "A\0"
            for count in (3, 4, 12)
            for suffix in ("", "12", "123")
        }
    )
    expected = {
        pair: 1
        for pair in combinations(texts, 2)
        if 5 * levenshtein(*pair) <= max(map(len, pair))
    }
    df = make_df(
        spark,
        [(0, 0, text, 0.2) for text in texts],
        "scope int, side int, text string, tolerance double",
    )
    assert len(expected) > 20
    assert (
        to_multiset(
            find_close_pairs(df).selectExpr("left.text AS a", "right.text AS b")
        )
        == expected
    )
