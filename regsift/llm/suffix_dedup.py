"""Remove long byte strings that occur more than once, using merged Burrows-Wheeler transforms (BWTs).

A suffix array is many times larger than its corpus, so the corpus is first split into partitions that
can be searched independently. A *window* is a substring of the minimum length to remove. Its *anchor*
is its minimizer: the slightly shorter substring with the smallest hash, so equal windows have equal
anchors. Consecutive windows with the same anchor form a *piece*.

1. Count anchors across the corpus. A piece with a unique anchor has no duplicate windows.
2. Partition the remaining pieces by anchor. Each partition builds one BWT per shard of its pieces
   and merges them. Suffix intervals with a common prefix of a full window are the duplicates.
3. Each partition reports its unique windows (singleton intervals). These have one location each,
   however many copies the duplicates have. All other windows in those pieces are removed.

Pieces with a hot (``crowded``) anchor are salted across all partitions, and their interval counts are summed afterwards.
Anchors, and the intervals of hot anchors, are identified by 128-bit hashes. Everything else is compared bytewise.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.llm import arrays, bwt
from regsift.llm.corpus import estimate_corpus_bytes
from regsift.llm.lots import (
    MESSAGE_SCHEMA,
    Exchange,
    assign_batches,
    find_indices,
    build_result_rows,
    in_order,
    choose_batch_bytes,
    apply_with_replies,
)

MAX_FLANK = 60
PART_BYTES = 256 << 10
SHARD_BYTES = 32 << 10
HASH_CHUNK_SIZE = 64 << 10
SPLIT_CHUNK_SIZE = 32 << 10

PIECE_SCHEMA = "anchor binary, before binary, after binary, crowded boolean, copies long, lot long, start long"
INTERVAL_SCHEMA = "window binary, copies long, lot long, start long, windows long"
RESULT_TYPES = {
    "n_bytes": "long",
    "removed_spans": "array<struct<start: long, stop: long>>",
    "kept_bytes": "binary",
}


class _Pieces(NamedTuple):
    """Each piece's start offset in the batch, window count and anchor, as parallel arrays."""

    start: np.ndarray
    windows: np.ndarray
    anchor_start: np.ndarray
    anchor_code: np.ndarray

    def take(self, selection: np.ndarray) -> "_Pieces":
        return _Pieces(*[values[selection] for values in self])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return arrays.to_binary_array(
        data[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [
            xxhash.xxh3_128_digest(raw[start : start + length])
            for start in starts.tolist()
        ],
        pa.binary(),
    )


def _deduplicate_pieces(pieces: pa.Table) -> pa.Table:
    """Merge identical pieces and sum their counts. ``start`` is only read for unique pieces, so any value works."""
    grouped = pieces.group_by(
        ["anchor", "before", "after", "crowded", "lot"], use_threads=False
    )
    totals = grouped.aggregate([("copies", "sum"), ("start", "min")])
    return totals.rename_columns({"copies_sum": "copies", "start_min": "start"})


def _encode_anchors(anchors: pa.Array) -> pa.Array:
    """Encode each distinct anchor in a partition as one symbol: a byte invalid in UTF-8, then a base-128 id."""
    anchor_ids = anchors.dictionary_encode().indices.to_numpy()
    symbols = np.full((len(anchor_ids), bwt.SYMBOL_BYTES), 0xFF, np.uint8)
    symbols[:, 1:] = anchor_ids[:, None] >> 7 * np.arange(bwt.SYMBOL_BYTES - 1) & 0x7F
    return arrays.to_binary_array(
        symbols.ravel(), np.arange(len(anchor_ids) + 1) * bwt.SYMBOL_BYTES
    )


def _expand_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        stops = stops + is_continuation_byte[stops]
    return starts, stops


@dataclass(frozen=True)
class _SuffixSearch:
    """Executor-side steps of the search. ``flank`` is the number of bytes in a window outside its anchor."""

    length: int
    flank: int
    crowd: int
    whole_characters: bool
    anchors: Exchange

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> _Pieces:
        chunks = []
        for rows in arrays.slices_by_size(np.diff(offsets), HASH_CHUNK_SIZE):
            chunk_start = offsets[rows.start]
            chunk_end = offsets[rows.stop]
            hashes = arrays.rolling_hashes(
                data[chunk_start:chunk_end], self.length - self.flank
            )
            # Select anchors by the low 32 bits, so the high 32 bits still distribute them evenly across buckets.
            sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
            starts = np.flatnonzero(
                arrays.window_start_mask(
                    offsets[rows.start : rows.stop + 1] - chunk_start, self.length
                )
            )
            minimizers = (
                _sliding_minimum(sort_keys, self.flank + 1)
                .astype(np.uint32)
                .take(starts)
            )
            runs = arrays.run_offsets(minimizers)
            anchor_starts = minimizers[runs[:-1]].astype(np.int64)
            codes = self.anchors.codes(
                hashes[anchor_starts] ^ hashes[anchor_starts] >> 32
            )
            chunks.append(
                (
                    starts[runs[:-1]] + chunk_start,
                    np.diff(runs),
                    anchor_starts + chunk_start,
                    codes,
                )
            )
        return _Pieces(*map(np.concatenate, zip(*chunks)))

    def _shared_pieces(
        self, data: np.ndarray, offsets: np.ndarray, replies: pa.Table
    ) -> tuple[_Pieces, np.ndarray]:
        """Return the pieces whose anchor occurs more than once, and a hot-anchor flag for each."""
        pieces = self._pieces(data, offsets)
        codes, records = self.anchors.read(replies)
        reply_indices = find_indices(pieces.anchor_code, codes)
        return (
            pieces.take(reply_indices >= 0),
            records["crowded"][reply_indices[reply_indices >= 0]],
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        batch = in_order(rows)
        data, offsets = arrays.to_flat_bytes(batch["text"])
        pieces = self._pieces(data, offsets)
        codes, anchor_ids = np.unique(pieces.anchor_code, return_inverse=True)
        counts = np.bincount(
            anchor_ids,
            batch["copies"].to_numpy()[
                arrays.find_segment_indices(offsets, pieces.start)
            ],
        )
        return self.anchors.ask(batch, codes, count=np.minimum(counts, 0xFFFF))

    def judge_anchors(self, requests: np.ndarray) -> tuple[np.ndarray, dict]:
        _, anchor_ids = np.unique(requests["key"], return_inverse=True)
        counts = np.bincount(anchor_ids, requests["count"])[anchor_ids]
        return counts > 1, {"crowded": counts > self.crowd}

    def _cut(self, data: np.ndarray, pieces: _Pieces) -> dict:
        anchor_length = self.length - self.flank
        prefix_lengths = pieces.anchor_start - pieces.start
        return {
            "anchor": _hash_substrings(data, pieces.anchor_start, anchor_length),
            "before": _extract_substrings(data, pieces.start, prefix_lengths),
            "after": _extract_substrings(
                data,
                pieces.anchor_start + anchor_length,
                self.flank - prefix_lengths + pieces.windows - 1,
            ),
            "start": pieces.start,
        }

    def cut_pieces(self, batch: pa.RecordBatch, replies: pa.Table) -> pa.Table:
        """Extract the batch's distinct shared pieces. Runs in chunks, as periodic text yields a piece per period."""
        data, offsets = arrays.to_flat_bytes(batch["text"])
        pieces, is_hot = self._shared_pieces(data, offsets, replies)
        chunks = []
        for chunk_indices in np.array_split(
            np.arange(len(is_hot)), len(is_hot) // SPLIT_CHUNK_SIZE + 1
        ):
            text_indices = arrays.find_segment_indices(
                offsets, pieces.start[chunk_indices]
            )
            metadata = {
                "crowded": is_hot[chunk_indices],
                "copies": batch["copies"].take(text_indices),
                "lot": batch["lot"].take(text_indices),
            }
            chunks.append(
                _deduplicate_pieces(
                    pa.table(self._cut(data, pieces.take(chunk_indices)) | metadata)
                )
            )
        return _deduplicate_pieces(pa.concat_tables(chunks))

    def _intervals(
        self, pieces: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a representative window (piece index and offset) and the occurrence count of each suffix interval."""
        texts = pc.binary_join_element_wise(
            pieces["before"], _encode_anchors(pieces["anchor"]), pieces["after"], b""
        )
        data, offsets = arrays.to_flat_bytes(texts)
        depth = self.flank + bwt.SYMBOL_BYTES
        sizes = np.diff(offsets)
        shards = [
            data[offsets[rows.start] : offsets[rows.stop]]
            for rows in arrays.slices_by_size(sizes, SHARD_BYTES)
        ]
        suffixes, lcp = bwt.merge(
            [bwt.compute_bwt(shard, depth) for shard in shards], depth
        )

        is_window = arrays.window_start_mask(offsets, depth)[suffixes]
        windows = suffixes[is_window]
        interval_starts = arrays.run_offsets(np.cumsum(lcp < depth)[is_window])[:-1]
        counts = np.zeros(len(data), np.int64)
        counts[windows[interval_starts]] = np.add.reduceat(
            np.repeat(pieces["copies"].to_numpy(), sizes)[windows], interval_starts
        )
        positions = np.flatnonzero(counts)
        piece_indices = arrays.find_segment_indices(offsets, positions)
        return piece_indices, positions - offsets[piece_indices], counts[positions]

    def _window_names(
        self,
        pieces: pa.RecordBatch,
        piece_indices: np.ndarray,
        window_offsets: np.ndarray,
    ) -> pa.Array:
        serialized = pc.binary_join_element_wise(
            pieces["before"], b"\xff", pieces["anchor"], pieces["after"], b""
        )
        data, offsets = arrays.to_flat_bytes(serialized)
        return _hash_substrings(
            data,
            offsets[piece_indices] + window_offsets,
            self.flank + 1 + xxhash.xxh3_128().digest_size,
        )

    def search_part(self, partition: pa.Table) -> pa.Table:
        """Return runs of unique windows, plus the intervals that may span partitions, keyed by window hash."""
        pieces = partition.sort_by("lot").combine_chunks().to_batches()[0]
        piece_indices, window_offsets, counts = self._intervals(pieces)
        batch_ids = pieces["lot"].to_numpy()[piece_indices]
        starts = pieces["start"].to_numpy()[piece_indices] + window_offsets
        is_hot = pieces["crowded"].to_numpy(zero_copy_only=False)[piece_indices]
        singletons = np.flatnonzero(~is_hot & (counts == 1))
        runs = arrays.run_offsets(
            piece_indices[singletons],
            window_offsets[singletons] - np.arange(len(singletons)),
        )
        window_hashes = self._window_names(
            pieces, piece_indices[is_hot], window_offsets[is_hot]
        )
        output_indices = np.concatenate([singletons[runs[:-1]], np.flatnonzero(is_hot)])
        return pa.table(
            {
                "window": pa.concat_arrays(
                    [pa.nulls(len(runs) - 1, pa.binary()), window_hashes]
                ),
                "copies": counts[output_indices],
                "lot": batch_ids[output_indices],
                "start": starts[output_indices],
                "windows": np.concatenate(
                    [np.diff(runs), np.ones(len(window_hashes), np.int64)]
                ),
            }
        )

    def remove(self, batch: pa.RecordBatch, replies: pa.Table) -> dict:
        data, offsets = arrays.to_flat_bytes(batch["text"])
        pieces, _ = self._shared_pieces(
            data, offsets, replies.filter(replies["records"].is_valid())
        )
        unique_windows = replies.filter(replies["records"].is_null())
        is_duplicate = arrays.covered(
            pieces.start, pieces.start + pieces.windows, len(data)
        )
        is_duplicate[
            arrays.concat_ranges(
                unique_windows["start"].to_numpy(), unique_windows["windows"].to_numpy()
            )
        ] = False
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        stops = boundaries[1::2] - 1 + self.length
        if self.whole_characters:
            starts, stops = _expand_to_char_boundaries(data, starts, stops)
        starts, stops = arrays.merged(starts, stops, offsets)
        kept_offsets = (
            offsets
            - arrays.lengths_to_offsets(stops - starts)[
                np.searchsorted(starts, offsets)
            ]
        )
        return {
            "n_bytes": np.diff(offsets),
            "removed_spans": arrays.to_span_lists(starts, stops, offsets),
            "kept_bytes": arrays.to_binary_array(
                data[~arrays.covered(starts, stops, len(data))], kept_offsets
            ),
        }


def _find_unique_windows(
    pieces: DataFrame, search: _SuffixSearch, parts: int
) -> DataFrame:
    salt = F.when(F.col("crowded"), F.concat("before", "after"))
    partitioned = pieces.withColumn(
        "part", F.pmod(F.xxhash64("anchor", salt), F.lit(parts))
    ).repartition("part")
    agg_exprs = [
        F.sum("copies").alias("copies"),
        F.min("lot").alias("lot"),
        F.min("start").alias("start"),
    ]
    distinct_pieces = partitioned.groupBy(
        "part", "anchor", "before", "after", "crowded"
    ).agg(*agg_exprs)
    intervals = distinct_pieces.groupBy("part").applyInArrow(
        lambda partition: search.search_part(partition), INTERVAL_SCHEMA
    )
    location_key = F.when(F.isnull("window"), F.struct("lot", "start"))
    window_counts = intervals.groupBy("window", location_key).agg(
        *agg_exprs, F.min("windows").alias("windows")
    )
    return window_counts.filter("copies = 1").select("lot", "start", "windows")


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    whole_characters: bool = False,
    crowd: int = 1000,
    lot_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that also occurs at another position in any text.

    All occurrences are removed, overlapping ones count, and matches never cross documents. Returns each input
    row with ``text`` replaced by ``n_bytes``, the maximal ``removed_spans`` and ``kept_bytes``.
    With ``whole_characters``, spans expand to the nearest character boundaries, so the output is valid
    UTF-8. ``crowd`` (the count above which an anchor is salted) and ``lot_bytes`` only affect performance.

    Nothing is removed from null, empty or short texts. Ids are ignored and may be null or duplicated;
    a duplicate row counts as another occurrence. Empty input returns an empty result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    flank = min(MAX_FLANK, min_length // 2) // bwt.SYMBOL_BYTES * bwt.SYMBOL_BYTES
    corpus_bytes = estimate_corpus_bytes(docs)
    lot_bytes = lot_bytes or choose_batch_bytes(docs, corpus_bytes)
    anchor_exchange = Exchange.sized_for(
        2 * corpus_bytes / (flank + 2),
        lot_bytes,
        [("count", "<u2")],
        [("crowded", "?")],
    )
    search = _SuffixSearch(min_length, flank, crowd, whole_characters, anchor_exchange)

    batches = assign_batches(docs, corpus_bytes, lot_bytes)
    anchor_counts = batches.groupBy("lot").applyInArrow(
        lambda batch: search.count_anchors(batch), MESSAGE_SCHEMA
    )
    shared_anchors = anchor_exchange.answer(anchor_counts, search.judge_anchors)
    pieces = apply_with_replies(
        batches, shared_anchors, search.cut_pieces, PIECE_SCHEMA
    )
    unique_windows = _find_unique_windows(
        pieces, search, parts=max(2, math.ceil(corpus_bytes / PART_BYTES))
    )
    return build_result_rows(
        batches,
        shared_anchors.unionByName(unique_windows, allowMissingColumns=True),
        search.remove,
        RESULT_TYPES,
    )
