import os
import random
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regsift.llm import arrays, bpe
from tests.llm.support import make_edge_case_rows, documents
from tests.support import collect_column, make_df

FRAGMENTS = [
    *"'  \n\t\r\x1c\x85\xa0\u3000\u0301ast1٣!é漢🙂",
    *"re ve ll 'm 'd <|endoftext|> <|end the".split(),
]


def encode_texts(vocabulary, texts):
    ids, offsets = bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def expected(library_tokenizer, texts):
    return [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(
    vocabulary, library_tokenizer, texts
):
    assert encode_texts(vocabulary, texts) == expected(library_tokenizer, texts)


def test_token_ids_match_reference_for_repeated_chars_long_words_and_all_unicode_planes(
    vocabulary, library_tokenizer
):
    rng = random.Random(3)
    texts = [char * length for char in "a0=. \n-é" for length in (*range(1, 140), 3000)]
    texts += [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in (*range(200), 30_000)
    ]
    texts += [
        "".join(
            f"a{chr(codepoint)}1{chr(codepoint)} "
            for codepoint in range(0, 0x110000, 97)
            if codepoint >> 11 != 0x1B
        )
    ]
    assert encode_texts(vocabulary, texts) == expected(library_tokenizer, texts)


def test_refuted_flags_exactly_the_incorrect_tokenizations(
    vocabulary, library_tokenizer
):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("aaeeinrst", k=rng.randint(1, 9))) for _ in range(5000)
    ]
    data, offsets = arrays.to_flat_bytes(pa.array(words))
    token_slots = vocabulary.propose(data, offsets[:-1], offsets[1:])
    candidates = [
        word_slots[word_slots >= 0].tolist()
        for word_slots in np.split(token_slots, offsets[1:-1])
    ]
    mismatches = [
        candidate != ids
        for candidate, ids in zip(candidates, expected(library_tokenizer, words))
    ]
    assert vocabulary.refuted(token_slots, offsets).tolist() == mismatches
    assert 0 < sum(mismatches) < len(words)


def test_full_word_cache_does_not_affect_token_ids(
    vocabulary, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    encoder = bpe.Encoder(vocabulary)
    for text in [text or "" for _, text in make_edge_case_rows()]:
        assert [encoder.encode(pa.array([text]))[0].tolist()] == expected(
            library_tokenizer, [text]
        )


def test_column_encoding_matches_reference_and_round_trips(
    spark, vocabulary, library_tokenizer
):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "ids", bpe.encode(F.col("text"), vocabulary)
    )
    rows = docs_df.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary)).collect()
    assert [row.ids for row in rows] == expected(
        library_tokenizer, [row.text or "" for row in rows]
    )
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decoding_invalid_sequences_matches_reference(
    spark, vocabulary, library_tokenizer
):
    rng = random.Random(7)
    sequences = [rng.choices(range(94, 256), k=6) for _ in range(300)] + [
        [50256, 99_999, 64]
    ]
    df = make_df(
        spark, [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "ids array<int>"
    )
    decoded = collect_column(
        df.select(bpe.decode(F.col("ids"), vocabulary).alias("text")), "text"
    )
    assert decoded == [
        *[
            library_tokenizer.decode(ids, skip_special_tokens=False)
            for ids in sequences
        ],
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
