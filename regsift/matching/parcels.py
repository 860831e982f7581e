"""Task-local packing of narrow rows into one compressed binary value (a *parcel*) per destination.

With row-wise compression, a low-cardinality column still costs several bytes per row. A parcel is byte-transposed:
it stores the first byte of every row, then the second, and so on, so such columns compress to almost nothing.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "destination bigint, row_count bigint, content binary"
ROWS_AT_ONCE = 400_000


def iter_row_chunks(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate batches into chunks of about ``ROWS_AT_ONCE`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_AT_ONCE:
            chunk = np.concatenate(buffer)
            buffer = []
            row_count = 0
            yield chunk
    if row_count:
        yield np.concatenate(buffer)


def group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct value, in ascending order."""
    order = values.argsort(kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def pack(rows: np.ndarray, destinations: np.ndarray) -> pa.RecordBatch:
    """Compress rows into one parcel per destination. ``rows`` must be a non-empty structured array."""
    row_bytes = rows.view(np.uint8).reshape(len(rows), -1)
    groups = group_indices_by_value(destinations)
    return pa.record_batch(
        {
            "destination": [int(destinations[indices[0]]) for indices in groups],
            "row_count": [len(indices) for indices in groups],
            "content": [
                pa.compress(row_bytes[indices].T.copy(), "zstd", asbytes=True)
                for indices in groups
            ],
        }
    )


def unpack(parcels: pa.Table, row_dtype: np.dtype) -> np.ndarray:
    """Decompress all parcels into a single structured array."""
    counts = parcels["row_count"].to_pylist()
    row_bytes = np.empty((sum(counts), row_dtype.itemsize), np.uint8)
    offset = 0
    for count, content in zip(counts, parcels["content"]):
        decompressed = pa.decompress(
            content.as_buffer(), count * row_dtype.itemsize, "zstd"
        )
        row_bytes[offset : offset + count] = (
            np.frombuffer(decompressed, np.uint8).reshape(-1, count).T
        )
        offset += count
    return row_bytes.view(row_dtype).ravel()
