"""Vectorized edit distance filtering of candidate pairs within a single task.

Spark's ``levenshtein`` fills the dynamic programming matrix cell by cell. Packing a matrix column into
one machine word is many times faster (Myers, "A fast bit-vector algorithm for approximate string matching").
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BITS = 64

# Characters are hashed into this many codes. Collisions can only reduce distances, so no match is missed.
_CODES = 127
_PAIRS_IN_CACHE = 8_192


def _encode_texts(texts: pa.ChunkedArray) -> np.ndarray:
    """Encode texts as a matrix of character codes, with one row per position and one column per text."""
    padded = np.array(texts.fill_null("").to_pylist(), dtype=f"U{WORD_BITS}")
    return (padded.view(np.uint32).reshape(-1, WORD_BITS).T % _CODES).astype(
        np.intp, order="C"
    )


def _build_position_masks(texts: pa.ChunkedArray) -> np.ndarray:
    """Build a bitmask of the positions at which each character code occurs in each text."""
    masks = np.zeros((len(texts), _CODES), dtype=np.uint64)
    for position, codes in enumerate(_encode_texts(texts)):
        masks[np.arange(len(texts)), codes] |= np.uint64(1 << position)
    return masks


def _compute_edit_distances(
    masks: np.ndarray,
    long: np.ndarray,
    long_lengths: np.ndarray,
    codes: np.ndarray,
    short: np.ndarray,
) -> np.ndarray:
    """Compute each pair's edit distance. ``long`` indexes rows of ``masks`` and ``short`` columns of ``codes``."""
    vert_neg = np.zeros(len(long), dtype=np.uint64)
    vert_pos, mask_offsets = ~vert_neg, long * _CODES
    for position_codes in codes:
        match_mask = masks.take(mask_offsets + position_codes.take(short))
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = ((vert_neg | ~(diag_zero | vert_pos)) << 1) | 1
        vert_pos = ((vert_pos & diag_zero) << 1) | ~(horiz_pos | diag_zero)
        vert_neg = horiz_pos & diag_zero
    pad_bits = (WORD_BITS - long_lengths).astype(np.uint64)
    return (
        len(codes)
        + np.bitwise_count(vert_pos << pad_bits).astype(int)
        - np.bitwise_count(vert_neg << pad_bits)
    )


def _iter_candidate_pairs(
    chunks: pa.Table, windows: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the chunk and window indices that pass the position and character filters, by shorter text length."""
    columns = ("id", "length", "start", "sketch")
    ids, lengths, starts, sketches = (chunks[name].to_numpy() for name in columns)
    window_ids, window_lengths, window_starts, window_sketches = (
        windows[name].to_numpy() for name in columns
    )
    sketches = sketches.view(np.uint64)
    window_sketches = window_sketches.view(np.uint64)
    edits = chunks["edits"].to_numpy()

    for length in np.unique(window_lengths):
        chunk_idx = np.flatnonzero((lengths >= length) & (lengths - edits <= length))[
            :, None
        ]
        window_idx = np.flatnonzero(window_lengths == length)
        missing_chars = np.bitwise_count(
            window_sketches[window_idx] & ~sketches[chunk_idx]
        )
        rows, cols = np.nonzero(
            missing_chars <= edits[chunk_idx] - (lengths[chunk_idx] - length)
        )

        long, short = chunk_idx[rows, 0], window_idx[cols]
        length_diff = lengths[long] - length
        shift = starts[long] - window_starts[short]
        min_edits = np.maximum(
            abs(shift) + abs(length_diff - shift),
            np.bitwise_count(sketches[long] & ~window_sketches[short]),
        )
        is_candidate = (min_edits <= edits[long]) & (
            (length_diff > 0) | (ids[long] > window_ids[short])
        )
        yield length, long[is_candidate], short[is_candidate]


def close_hits(chunks: pa.Table, windows: pa.Table) -> pa.Table:
    """Return the aligned chunk-window pairs of one join key whose texts may be within the edit limit.

    Texts longer than ``WORD_BITS`` arrive as null and bypass the distance check.
    """
    lengths = chunks["length"].to_numpy()
    edits = chunks["edits"].to_numpy()
    masks = _build_position_masks(chunks["text"])
    codes = _encode_texts(windows["text"])

    hits = [np.empty((2, 0), dtype=np.intp)]
    for length, chunk_idx, window_idx in _iter_candidate_pairs(chunks, windows):
        for offset in range(0, len(chunk_idx), _PAIRS_IN_CACHE):
            long = chunk_idx[offset : offset + _PAIRS_IN_CACHE]
            short = window_idx[offset : offset + _PAIRS_IN_CACHE]
            distances = _compute_edit_distances(
                masks, long, lengths[long], codes[:length], short
            )
            hits.append(
                np.stack([long, short])[
                    :, (distances <= edits[long]) | (lengths[long] > WORD_BITS)
                ]
            )
    long, short = np.concatenate(hits, axis=1)
    matched = chunks.select(["id", "spare"]).take(long)
    return pa.table(
        {
            "a_id": matched["id"],
            "b_id": windows["id"].take(short),
            "spare": matched["spare"],
        }
    )
