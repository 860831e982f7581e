import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from regsift.llm.packing import as_matrix, pack_best_fit, pack_documents
from tests.llm.support import make_edge_case_rows, documents

END = 50256


def reference_best_fit(lengths, capacity):
    remaining = []
    for length in lengths:
        _, seq_id = min(
            [(free, i) for i, free in enumerate(remaining) if free >= length],
            default=(0, len(remaining)),
        )
        remaining += [capacity] * (seq_id == len(remaining))
        remaining[seq_id] -= length
        yield seq_id


def unpack_sequences(sequences):
    """Validate position IDs and padding, and return a Counter of (doc_id, offset, token IDs) segments."""
    segments = Counter()
    for row, ids, positions in zip(
        sequences.to_pylist(),
        as_matrix(sequences),
        as_matrix(sequences, "position_ids"),
    ):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert set(ids[row["n_tokens"] :]) <= {END}
        for (start, stop), doc_id, offset in zip(
            pairwise(row["cu_seqlens"]), row["doc_ids"], row["doc_offsets"]
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            segments[doc_id, offset, tuple(ids[start:stop].tolist())] += 1
    return segments


def expected_segments(rows, tokenizer, seq_len):
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, END]) for doc_id, text in rows
    ]
    return Counter(
        (doc_id, i, tuple(ids[i : i + seq_len]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), seq_len)
    )


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_segment_tree_best_fit_matches_linear_search(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=500), reverse=True
    )

    def get_token_counts(seq_ids):
        return sorted(
            Counter(
                seq_id
                for seq_id, length in zip(seq_ids, lengths)
                for _ in range(length)
            ).values()
        )

    assert get_token_counts(pack_best_fit(lengths, capacity)) == get_token_counts(
        list(reference_best_fit(lengths, capacity))
    )


def test_chooses_best_fit_over_first_fit():
    assert pack_best_fit([7, 5, 4, 1], 10) == [0, 1, 1, 1]


def test_written_sequences_contain_each_token_once_with_low_padding(
    spark, vocabulary, library_tokenizer, tmp_path
):
    rows = make_edge_case_rows()
    pack_documents(
        documents(spark, rows), vocabulary, 128, pack_bytes=100_000
    ).write.parquet(str(tmp_path / "out"))
    sequences = pq.read_table(tmp_path / "out")
    assert as_matrix(sequences).shape == (len(sequences), 128)
    assert unpack_sequences(sequences) == expected_segments(
        rows, library_tokenizer, 128
    )
    assert sum(sequences["n_tokens"].to_pylist()) > 0.98 * 128 * len(sequences)


def test_pack_skewed_by_duplicate_rows_is_processed_in_batches(
    spark, configure, vocabulary, library_tokenizer
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = [(1, "the same short text")] * 400
    sequences = pack_documents(
        documents(spark, rows), vocabulary, 16, pack_bytes=500
    ).toArrow()
    assert unpack_sequences(sequences) == expected_segments(rows, library_tokenizer, 16)
    assert sorted(sequences["sequence"].to_pylist()) == list(range(len(sequences)))
