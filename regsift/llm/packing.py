"""Pack tokenized documents into training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, and no tokens are dropped (Ding et al., "Fewer
truncations improve language modeling", 2024). Segments are hash-partitioned into *packs* of bounded
size. Within each pack, segments are assigned longest first to the best-fitting sequence.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.llm import arrays
from regsift.llm.bpe import CHUNK_BYTES, Encoder, Vocabulary
from regsift.llm.corpus import document_id, estimate_corpus_bytes, sanitized_text

PACK_BYTES = 8 << 20
SEGMENT_SCHEMA = "doc_id long, doc_offset long, length int, ids binary"
SEQUENCE_SCHEMA = (
    "pack long, sequence long, sequence_length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class FreeSpaceIndex:
    """Open sequences indexed by free space. A segment tree tracks which amounts of free space are available."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occupied = [False] * (2 * self.leaves)
        self.sequences = defaultdict(list)

    def put(self, seq_id: int, free_space: int) -> None:
        """Add a sequence with the given free space."""
        self.sequences[free_space].append(seq_id)
        self._mark(free_space, True)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting sequence and return its id and free space, or None if nothing fits."""
        node = self.leaves + required_space
        while not self.occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.occupied[2 * node] else 2 * node + 1
        free_space = node - self.leaves
        seq_id = self.sequences[free_space].pop()
        self._mark(free_space, bool(self.sequences[free_space]))
        return seq_id, free_space

    def _mark(self, free_space: int, occupied: bool) -> None:
        node = self.leaves + free_space
        while node and self.occupied[node] != occupied:
            self.occupied[node] = occupied
            occupied = occupied or self.occupied[node ^ 1]
            node = node // 2


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Apply best-fit bin packing in input order and return the sequence id assigned to each length."""
    index = FreeSpaceIndex(capacity)
    assignments = []
    num_sequences = 0
    for length in lengths:
        seq_id, free_space = index.take(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, seq_id + 1)
        index.put(seq_id, free_space - length)
        assignments.append(seq_id)
    return assignments


def _choose_unsigned_dtype(num_values: int) -> np.dtype:
    return np.dtype("<u2" if num_values <= 1 << 16 else "<u4")


def _tokenize_into_segments(
    batches, vocabulary: Vocabulary, capacity: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for docs in arrays.chunk_text_batches(batches, CHUNK_BYTES):
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(
            ids.astype(_choose_unsigned_dtype(len(vocabulary.tokens))),
            offsets[1:],
            eos_id,
        )
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        doc_offsets = arrays.concat_ranges(0 * counts, counts) * capacity
        segment_offsets = np.append(offsets[doc_idx] + doc_offsets, len(ids))
        lengths = np.diff(segment_offsets).astype(np.int32)
        columns = [
            docs["doc_id"].take(doc_idx),
            doc_offsets,
            lengths,
            arrays.to_binary_array(ids, segment_offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "doc_offset", "length", "ids"])


def _iter_pack_tables(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pack as one table, or as several if skew from duplicate rows has made it oversized."""
    buffer = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) > flush_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _build_sequences(
    segments: pa.Table,
    first_seq_id: int,
    capacity: int,
    eos_id: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    segments = segments.sort_by([("length", "descending"), *tie_breakers])
    seq_ids, order = arrays.stable_sort(
        np.array(pack_best_fit(segments["length"].to_pylist(), capacity))
    )
    segments = segments.take(order).combine_chunks().to_batches()[0]
    lengths = segments["length"].to_numpy()
    seq_offsets = arrays.run_offsets(seq_ids)
    num_sequences = len(seq_offsets) - 1
    token_offsets = arrays.lengths_to_offsets(lengths)
    token_counts = np.diff(token_offsets[seq_offsets])

    mask = np.arange(capacity) < token_counts[:, None]
    input_ids = np.full(mask.shape, eos_id, id_dtype)
    position_ids = np.zeros(mask.shape, _choose_unsigned_dtype(capacity))
    positions = np.arange(capacity, dtype=position_ids.dtype)
    input_ids[mask] = arrays.to_flat_bytes(segments["ids"])[0].view(id_dtype)
    position_ids[mask] = np.concatenate(
        [positions[:length] for length in lengths.tolist()]
    )
    cu_seqlens = np.insert(
        token_offsets[1:] - token_offsets[seq_offsets[seq_ids]], seq_offsets[:-1], 0
    ).astype(np.int32)
    row_offsets = np.arange(num_sequences + 1)
    return pa.record_batch(
        {
            "pack": segments["pack"][:num_sequences],
            "sequence": first_seq_id + row_offsets[:-1],
            "sequence_length": np.full(num_sequences, capacity, np.int32),
            "n_tokens": token_counts.astype(np.int32),
            "input_ids": arrays.to_binary_array(
                input_ids.ravel(), row_offsets * capacity
            ),
            "position_ids": arrays.to_binary_array(
                position_ids.ravel(), row_offsets * capacity
            ),
            "cu_seqlens": arrays.to_list_array(cu_seqlens, seq_offsets + row_offsets),
            "doc_ids": arrays.to_list_array(segments["doc_id"], seq_offsets),
            "doc_offsets": arrays.to_list_array(segments["doc_offset"], seq_offsets),
        }
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    eos_token: str = "<|endoftext|>",
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into one row per training sequence, keyed by ``pack`` and ``sequence``.

    ``input_ids`` and ``position_ids`` are matrix rows of little-endian uint16 values, or uint32 when
    needed (see ``as_matrix``). Positions restart at each segment, and ``cu_seqlens`` holds the cumulative
    segment lengths, starting at zero. Each row is padded with the EOS token after ``n_tokens``.
    ``doc_ids`` and ``doc_offsets`` give each segment's source document and its token offset in it.

    The EOS token is appended to every document, so a null or empty text yields only that token. Null and
    duplicate ids are preserved, and duplicate rows are each packed. Other columns are ignored, and
    empty input yields no sequences.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    eos_id = vocabulary.specials[eos_token.encode()]
    id_dtype = _choose_unsigned_dtype(len(vocabulary.tokens))

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_seq_id = 0
        for table in _iter_pack_tables(batches, 4 * pack_bytes):
            sequences = _build_sequences(
                table, first_seq_id, sequence_length, eos_id, id_dtype
            )
            first_seq_id += sequences.num_rows
            yield sequences

    segments = docs.select(document_id(), sanitized_text()).mapInArrow(
        lambda batches: _tokenize_into_segments(
            batches, vocabulary, sequence_length, eos_id
        ),
        SEGMENT_SCHEMA,
    )
    num_packs = max(1, math.ceil(estimate_corpus_bytes(docs) / pack_bytes))
    bucketed = segments.withColumn(
        "pack", F.pmod(F.xxhash64("doc_id", "doc_offset", "ids"), F.lit(num_packs))
    )
    return bucketed.groupBy("pack").applyInArrow(pack_segments, SEQUENCE_SCHEMA)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode the token or position ids of one or more sequences, such as an output row group, into a matrix."""
    data, offsets = arrays.to_flat_bytes(sequences[column].combine_chunks())
    length = sequences["sequence_length"][0].as_py()
    return data.view(f"<u{offsets[1] // length}").reshape(-1, length)
