"""Array helpers for tasks. Many texts or lists are held as one flat array and the offsets that cut it."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The part that each position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """A mask of the positions in ranges that are sorted and do not overlap."""
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merged(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join ranges, sorted by both ends, that touch or overlap within one part."""
    opens = changes(find_segment_indices(offsets, starts))
    opens[1:] |= starts[1:] > stops[:-1]
    return starts[opens], stops[np.roll(opens, -1)]


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """A mask of the positions at which ``width`` elements of one part begin."""
    return covered(
        offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1]), offsets[-1]
    )


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative int64 keys in order, and where each came from. Equal keys keep their order."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting plain numbers is several times faster than sorting indexes by them.
    packed = keys << bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << bits) - 1)
    packed >>= bits
    return packed, order


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """A 64-bit polynomial hash of each run of ``width`` symbols, in an odd ``base``."""
    count = max(len(symbols) - width + 1, 0)
    bits = max(len(symbols).bit_length(), 19)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, bits)[: len(symbols)], out=sums[1:])
    hashes = sums[width:] - sums[:count]
    hashes *= _powers(pow(base, -1, 1 << 64), bits)[:count]
    hashes ^= hashes >> 32
    hashes *= np.uint64(base)
    return hashes


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of texts or binary values without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of a flat array of any type as binary values."""
    ends = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, content])


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """The parts of a flat array as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray, **more: np.ndarray
) -> pa.Array:
    """For each part, its ranges as ``start`` and ``stop`` from the part's own beginning, with further fields."""
    origins = offsets[find_segment_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - origins, stops - origins, *more.values()], ["start", "stop", *more]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters between ASCII white space, and the offsets of each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), lengths_to_offsets(filled)[parts.offsets.to_numpy()]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows in groups that exceed ``limit`` by less than their last row."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Batches cut down to about ``limit`` bytes of ``text``, which bounds the arrays computed from them."""
    for batch in batches:
        for rows in slices_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def chunk_text_arrays(batches: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """The same for arrays of texts, in which null becomes empty."""
    tables = (pa.record_batch({"text": texts.fill_null("")}) for texts in batches)
    return (chunk["text"] for chunk in chunk_text_batches(tables, limit))
