"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Each text is split into non-overlapping blocks of half the minimum passage length, so every
occurrence of such a passage contains a complete block.

1. Index the blocks, and probe the index with a block-sized window at every word position.
2. Extend each hit to the passage length, trying every split of the remaining words between left
   and right. Extensions are grouped by content rather than compared pairwise, so a block shared by
   thousands of documents costs one lookup per document, which returns the earliest source document.
3. Merge confirmed extensions that are consecutive in both documents into maximal repeats.

Extensions are compared by fingerprints of more than 96 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from regsift.llm import arrays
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

BYTES_PER_WORD = 6
IS_BLOCK, IN_SEVERAL_TEXTS = 1, 2
CHECK_HASH_BASE = 0xC2B2AE3D27D4EB4F
MAX_DOC_ID = np.iinfo(np.int64).max

# Each batch numbers the extensions it sends, so replies don't need to include the full fingerprint.
SOURCE_FIELDS = [("number", "<u4"), ("doc_id", "<i8"), ("start", "<u4")]
EXTENSION_FIELDS = [("check", "<u8"), *SOURCE_FIELDS]
RESULT_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "repeats": "array<struct<start: long, stop: long, source_id: long, source_start: long>>",
    "kept_text": "string",
}


class _HashedWords:
    """The words of all texts in a batch (``lot``), flattened into one array, with a hash per word."""

    def __init__(self, lot: pa.RecordBatch):
        self.words, self.offsets = arrays.split_words(lot["text"])
        self.doc_ids = lot["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        encoded = self.words.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self.hashes = hashes[encoded.indices.to_numpy()]

    def starts(self, width: int) -> np.ndarray:
        return np.flatnonzero(arrays.window_start_mask(self.offsets, width))


def _find_hits(probes: np.ndarray) -> tuple[np.ndarray, dict]:
    """Flag the windows that match a block and occur in more than one text."""
    keys, order = arrays.stable_sort(probes["key"].astype(np.int64))
    runs = arrays.run_offsets(keys)
    batch_counts = np.diff(runs)
    roles = np.bitwise_or.reduceat(probes["roles"][order], runs[:-1])
    is_hit = np.empty(len(probes), bool)
    is_hit[order] = np.repeat(
        (roles & IS_BLOCK > 0) & ((batch_counts > 1) | (roles & IN_SEVERAL_TEXTS > 0)),
        batch_counts,
    )
    return is_hit, {}


def _find_first_occurrences(
    keys, check_hashes, doc_ids, starts
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal extensions. Return each group's earliest index, in key order, and each extension's group id."""
    order = np.lexsort([starts, doc_ids, check_hashes, keys])
    is_earliest = arrays.changes(keys[order], check_hashes[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_earliest) - 1
    return order[is_earliest], group_ids


def _find_sources(extensions: np.ndarray) -> tuple[np.ndarray, dict]:
    """Flag the extensions that first occur in another batch, and return the location of that occurrence."""
    earliest, group_ids = _find_first_occurrences(
        *[extensions[name] for name in ("key", "check", "doc_id", "start")]
    )
    sources = {
        name: extensions[name][earliest[group_ids]] for name in ("doc_id", "start")
    }
    return earliest[group_ids] != np.arange(len(group_ids)), {
        "number": extensions["number"],
        **sources,
    }


@dataclass(frozen=True)
class _SubstringSearch:
    """Per-batch steps of substring deduplication."""

    length: int
    block: int
    index: Exchange
    sources: Exchange

    def _probes(self, words: _HashedWords) -> tuple[np.ndarray, np.ndarray]:
        positions = words.starts(self.block)
        return positions, self.index.codes(
            arrays.rolling_hashes(words.hashes, self.block)[positions]
        )

    def _extensions(
        self, words: _HashedWords, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the code, check hash, document id and start offset of the passages at the given batch positions."""
        text_indices = arrays.find_segment_indices(words.offsets, positions)
        return [
            self.sources.codes(
                arrays.rolling_hashes(words.hashes, self.length)[positions]
            ),
            arrays.rolling_hashes(words.hashes, self.length, CHECK_HASH_BASE)[
                positions
            ],
            words.doc_ids[text_indices],
            positions - words.offsets[text_indices],
        ]

    def _around_hits(self, words: _HashedWords, hits: pa.Table) -> np.ndarray:
        """Return the start positions of all passages that contain a hit."""
        positions, codes = self._probes(words)
        anchors = positions[find_indices(codes, self.index.read(hits)[0]) >= 0]
        contains_hit = np.zeros(len(words.hashes), bool)
        for left_offset in range(self.length - self.block + 1):
            contains_hit[np.maximum(anchors - left_offset, 0)] = True
        return np.flatnonzero(
            contains_hit & arrays.window_start_mask(words.offsets, self.length)
        )

    def probe(self, rows: pa.Table) -> pa.Table:
        lot = in_order(rows)
        words = _HashedWords(lot)
        positions, codes = self._probes(words)
        text_indices = arrays.find_segment_indices(words.offsets, positions)
        is_block = (positions - words.offsets[text_indices]) % self.block == 0
        codes, order = arrays.stable_sort(codes)
        runs = arrays.run_offsets(codes)
        in_several_texts = (
            text_indices[order[runs[:-1]]] != text_indices[order[runs[1:] - 1]]
        )
        roles = (
            IS_BLOCK * np.logical_or.reduceat(is_block[order], runs[:-1])
            + IN_SEVERAL_TEXTS * in_several_texts
        )
        return self.index.ask(lot, codes[runs[:-1]], roles=roles)

    def extend(self, lot: pa.RecordBatch, hits: pa.Table) -> pa.Table:
        words = _HashedWords(lot)
        codes, check_hashes, doc_ids, starts = self._extensions(
            words, self._around_hits(words, hits)
        )
        earliest, _ = _find_first_occurrences(codes, check_hashes, doc_ids, starts)
        fields = {
            "number": np.arange(len(earliest)),
            "check": check_hashes[earliest],
            "doc_id": doc_ids[earliest],
            "start": starts[earliest],
        }
        return self.sources.ask(lot, codes[earliest], **fields)

    def _repeats(
        self, words: _HashedWords, replies: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop, source document id and source offset of each maximal repeat in the batch."""
        positions = self._around_hits(words, replies.filter(replies["is_hit"]))
        codes, check_hashes, doc_ids, starts = self._extensions(words, positions)
        earliest, group_ids = _find_first_occurrences(
            codes, check_hashes, doc_ids, starts
        )
        _, records = self.sources.read(replies.filter(pc.invert(replies["is_hit"])))
        sources = np.array([doc_ids[earliest], starts[earliest]])
        sources[:, records["number"]] = records["doc_id"], records["start"]

        is_duplicate = sources[0, group_ids] < doc_ids
        positions, (source_ids, source_starts) = (
            positions[is_duplicate],
            sources[:, group_ids[is_duplicate]],
        )
        indices = np.arange(len(positions))
        runs = arrays.run_offsets(
            positions - indices, source_ids, source_starts - indices
        )
        run_starts, run_ends = runs[:-1], runs[1:] - 1
        return (
            positions[run_starts],
            positions[run_ends] + self.length,
            source_ids[run_starts],
            source_starts[run_starts],
        )

    def remove(self, lot: pa.RecordBatch, replies: pa.Table) -> dict:
        words = _HashedWords(lot)
        starts, stops, source_ids, source_starts = self._repeats(words, replies)
        keep_mask = ~arrays.covered(
            *arrays.merged(starts, stops, words.offsets), len(words.hashes)
        )
        kept_offsets = arrays.lengths_to_offsets(keep_mask)[words.offsets]
        sources = {"source_id": source_ids, "source_start": source_starts}
        return {
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - kept_offsets),
            "repeats": arrays.to_span_lists(starts, stops, words.offsets, **sources),
            "kept_text": pc.binary_join(
                arrays.to_list_array(words.words.filter(keep_mask), kept_offsets), " "
            ),
        }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, lot_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Returns each input row with ``text`` replaced by ``n_words``, ``n_removed``, ``kept_text`` (words joined
    by single spaces) and ``repeats``. Each repeat is a word span with the document id and word offset of
    its first occurrence; the span extends for as long as that occurrence remains the earliest source.

    Nothing is removed from null, empty or short texts. Rows that share an id, including duplicate rows, are
    not deduplicated against each other. Null ids sort last. Empty input returns an empty result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    corpus_bytes = estimate_corpus_bytes(docs)
    lot_bytes = lot_bytes or choose_batch_bytes(docs, corpus_bytes)
    index_exchange = Exchange.sized_for(
        corpus_bytes / BYTES_PER_WORD, lot_bytes, [("roles", "u1")], []
    )
    source_exchange = Exchange.sized_for(
        corpus_bytes / BYTES_PER_WORD, lot_bytes, EXTENSION_FIELDS, SOURCE_FIELDS
    )
    search = _SubstringSearch(
        min_words, (min_words + 1) // 2, index_exchange, source_exchange
    )

    batches = assign_batches(docs, corpus_bytes, lot_bytes)
    hits = index_exchange.answer(
        batches.groupBy("lot").applyInArrow(
            lambda lot: search.probe(lot), MESSAGE_SCHEMA
        ),
        _find_hits,
    )
    sources = source_exchange.answer(
        apply_with_replies(batches, hits, search.extend, MESSAGE_SCHEMA), _find_sources
    )
    replies = hits.selectExpr("*", "true AS is_hit").union(
        sources.selectExpr("*", "false AS is_hit")
    )
    return build_result_rows(batches, replies, search.remove, RESULT_TYPES)
