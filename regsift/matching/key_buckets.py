"""Task-local expansion and comparison of deletion keys for a set of buckets.

A key's ``cuts`` is a deletion bitmask with ``MAX_EDITS`` bits per gap between its characters, indexed from the
end. One bit is set for each character deleted in that gap. Deletions from two strings in the same gap pair up
as substitutions, so the popcount of the OR of their masks is the number of edits between them.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regsift.matching import parcels

MAX_LENGTH = 16
MAX_EDITS = 3
PAIR_BATCH_SIZE = 250_000

# Prevents floating-point error from turning a budget of exactly 4 edits into just under 4.
_FLOAT_TOLERANCE = 1e-4
_HASH_WEIGHTS = np.random.default_rng(0).integers(-(2**63), 2**63, MAX_LENGTH) | 1
_NUM_LANES = 65_521
_MAX_SIZE = 2**16 - 1
_ROW_DTYPE = np.dtype(
    [
        *[(name, "<i8") for name in ("bucket", "cuts", "id", "sketch")],
        *[(name, "<f8") for name in ("tolerance", "companion_tolerance")],
        *[(name, "<i4") for name in ("side", "length", "edits", "size", "head_length")],
        ("head", f"<U{MAX_LENGTH}"),
    ]
)

Columns = dict[str, np.ndarray]


def pack_batches(
    batches: Iterable[pa.RecordBatch], num_destinations: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into compressed parcels, routing all rows of a bucket to the same destination."""
    for rows in parcels.iter_row_chunks(map(_to_structured_array, batches)):
        # Sort similar rows together to improve compression.
        rows = rows.take(np.lexsort((rows["cuts"], rows["bucket"])))
        yield parcels.pack(rows, rows["bucket"] % num_destinations)


def pairs(packed: pa.Table, num_batches: int, screened: bool) -> pa.Table:
    """Return the id pairs of packed rows that share a key. If ``screened``, drop pairs that cannot match."""
    unpacked = parcels.unpack(packed, _ROW_DTYPE)
    id_pairs = [np.empty((2, 0), np.int64)]
    for indices in parcels.group_indices_by_value(
        (unpacked["bucket"] >> 32) % num_batches
    ):
        rows = {name: unpacked[name][indices] for name in _ROW_DTYPE.names}
        for a, b, edits in _iter_key_collisions(rows, *_find_shared_keys(rows)):
            if screened:
                is_candidate = _may_be_close(rows, a, b, edits)
                a, b = np.divmod(
                    np.unique(a[is_candidate] * len(indices) + b[is_candidate]),
                    len(indices),
                )
            id_pairs.append(np.sort([rows["id"][a], rows["id"][b]], axis=0))
    return pa.table(list(np.concatenate(id_pairs, axis=1)), names=["a_id", "b_id"])


def _to_structured_array(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch to a structured array, adding ``head_length`` as ``head`` may contain the padding character."""
    rows = np.empty(len(batch), _ROW_DTYPE)
    for name in batch.column_names:
        rows[name] = batch[name].to_numpy(zero_copy_only=False)
    rows["head_length"] = pc.utf8_length(batch["head"]).to_numpy()
    return rows


def _enumerate_deletions(length: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash weights and deletion bitmask of every variant with up to ``edits`` characters deleted."""
    variants = [
        positions
        for depth in range(edits + 1)
        for positions in combinations(range(length), depth)
    ]
    keep_mask = np.ones((len(variants), length), bool)
    cuts = [0] * len(variants)
    for variant_idx, positions in enumerate(variants):
        gaps = [
            position - num_deleted for num_deleted, position in enumerate(positions)
        ]
        for num_deleted, gap in enumerate(gaps):
            keep_mask[variant_idx, gap + num_deleted] = False
            cuts[variant_idx] |= 1 << (MAX_EDITS * gap + gaps[:num_deleted].count(gap))
    return (_HASH_WEIGHTS[keep_mask.cumsum(axis=1) - 1] * keep_mask)[:, ::-1], np.array(
        cuts, np.int64
    )


def _find_shared_keys(rows: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys that occur more than once, with their row indices and deletion bitmasks."""
    depth = np.bitwise_count(rows["cuts"])
    head_length = rows["head_length"].astype(np.int64)
    shift = MAX_EDITS * (rows["length"] - head_length - depth)
    shape_codes = head_length * (MAX_EDITS + 1) + rows["edits"] - depth
    keys, row_indices, cuts = [], [], []
    for shape_code in np.unique(shape_codes).tolist():
        indices, (length, edits) = np.flatnonzero(shape_codes == shape_code), divmod(
            shape_code, MAX_EDITS + 1
        )
        code_points = rows["head"].view("<i4").reshape(-1, MAX_LENGTH)[indices, :length]
        weights, head_cuts = _enumerate_deletions(length, edits)
        keys.append(
            ((code_points + 1) @ weights.T + rows["bucket"][indices, None]).ravel()
        )
        row_indices.append(indices.repeat(len(weights)))
        cuts.append(
            (head_cuts << shift[indices, None] | rows["cuts"][indices, None]).ravel()
        )
    keys = np.concatenate(keys)
    row_indices = np.concatenate(row_indices)
    cuts = np.concatenate(cuts)
    order = keys.argsort()
    is_duplicate = np.diff(keys[order]) == 0
    order = order[np.r_[False, is_duplicate] | np.r_[is_duplicate, False]]
    return keys[order], row_indices[order], cuts[order]


def _iter_key_collisions(
    rows: Columns, keys: np.ndarray, row_indices: np.ndarray, cuts: np.ndarray
) -> Iterator[tuple]:
    """Yield bounded batches of row indices ``a`` and ``b`` that share a key, with the implied edit counts."""
    if not len(keys):
        return
    sort_keys, upper_bounds = _compute_scan_ranges(rows, keys, row_indices, cuts)
    order = sort_keys.argsort()
    row_indices = row_indices[order]
    cuts = cuts[order]
    pair_counts = (
        sort_keys[order].searchsorted(upper_bounds[order], "right")
        - np.arange(len(order))
        - 1
    )
    split_points = np.flatnonzero(np.diff(pair_counts.cumsum() // PAIR_BATCH_SIZE)) + 1
    for batch_indices in np.split(np.arange(len(order)), split_points):
        counts = pair_counts[batch_indices]
        a = batch_indices.repeat(counts)
        b = a + 1 + np.arange(len(a)) - (counts.cumsum() - counts).repeat(counts)
        yield row_indices[a], row_indices[b], np.bitwise_count(cuts[a] | cuts[b])


def _compute_scan_ranges(
    rows: Columns, keys: np.ndarray, row_indices: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's sort key (key, lane, companion size) and the inclusive upper bound of its scan.

    With sequentially assigned numbers, hundreds of entries share each key. Sub-partitioning by deletion
    bitmask (the lane) and bounding the companion size prunes most of those pairs.
    """
    is_first = np.r_[True, np.diff(keys) != 0]
    key_rank = is_first.cumsum() - 1
    depth = np.bitwise_count(cuts)
    size = rows["size"][row_indices]
    # A string that is shorter than another with its key, or has no companion, must scan all entries for that key.
    needs_full_scan = (
        depth < np.maximum.reduceat(depth, np.flatnonzero(is_first))[key_rank]
    ) | (size < 0)
    # Equal-length strings that have used all their deletions match only if those pair up as substitutions.
    lane = (
        1 + np.where(depth == rows["edits"][row_indices], cuts % _NUM_LANES, 0)
    ) << 16
    min_similarity = 1 - _remaining_tolerance(
        rows, row_indices, depth, rows["length"][row_indices]
    )
    size_limit = np.divide(
        size, min_similarity, out=np.full(len(size), np.inf), where=min_similarity > 0
    )
    start_offset = np.where(needs_full_scan, 0, lane + np.minimum(size, _MAX_SIZE))
    end_offset = np.where(
        needs_full_scan,
        2**32 - 1,
        lane + np.minimum(size_limit, _MAX_SIZE).astype(np.int64),
    )
    return (key_rank << 32) + start_offset, (key_rank << 32) + end_offset


def _remaining_tolerance(
    rows: Columns, row_indices: np.ndarray, edits: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return the tolerance left for the companion field after ``edits`` edits to a string of this ``length``."""
    unused_fraction = np.maximum(
        1 - edits / np.maximum(length, 1) / rows["tolerance"][row_indices], 0
    )
    return rows["companion_tolerance"][row_indices] * unused_fraction + _FLOAT_TOLERANCE


def _may_be_close(
    rows: Columns, a: np.ndarray, b: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs within the edit limit whose companion fields may fit the remaining tolerance."""
    size_a, size_b = rows["size"][a], rows["size"][b]
    sketch_a = rows["sketch"][a].view(np.uint64)
    sketch_b = rows["sketch"][b].view(np.uint64)
    min_edits = np.maximum(
        np.bitwise_count(sketch_a & ~sketch_b) + np.maximum(size_b - size_a, 0),
        np.bitwise_count(sketch_b & ~sketch_a) + np.maximum(size_a - size_b, 0),
    )
    tolerance = _remaining_tolerance(
        rows, a, edits, np.maximum(rows["length"][a], rows["length"][b])
    )
    return (
        (rows["id"][a] != rows["id"][b])
        & (rows["side"][a] + rows["side"][b] == 0)
        & (edits <= np.maximum(rows["edits"][a], rows["edits"][b]))
        & (
            (np.minimum(size_a, size_b) < 0)
            | (min_edits <= np.maximum(size_a, size_b) * tolerance)
        )
    )
