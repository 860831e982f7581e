"""SimHash near-duplicate detection using a grid index over the popcounts of fingerprint segments.

A fingerprint is embedded as the number of set bits in each of its segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.

Embeddings within distance d differ in at most d coordinates. By the pigeonhole principle, they share a
cell in at least one of d + 1 grids over disjoint sets of coordinates. The same holds for the coordinates
a grid excludes, so an oversized cell is replaced by d + 1 finer grids. Cells still oversized at the last
level are split into tiles. Within a cell, pairs are filtered by Manhattan distance and verified by
Hamming distance, and each task emits only a spanning forest of its matches.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.llm import arrays
from regsift.llm.corpus import pack_row, document_key, unpack_row, sanitized_text
from regsift.matching.components import connected_components
from regsift.operators.skew import salted_join, with_group_aggregates
from regsift.workspace import materialize

HASH_SEED = 42
CHUNK_BYTES = 256 << 10
# Shorter segments preserve more of the fingerprint, which gives smaller cells.
SEGMENT_BITS = 2
MAX_GRIDS = 256
ROWS_PER_PART = 16_384


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = arrays.concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    shifted_words = [
        words.take(pa.array(starts + shift, mask=starts + shift >= ends))
        for shift in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *shifted_words, " ", null_handling="skip"
    ).cast(pa.binary())
    digests = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    bits = np.unpackbits(
        np.fromiter(digests, np.uint64, len(shingles)).view(np.uint8)
    ).reshape(-1, 64)
    bit_counts = np.array(
        [
            text_bits.sum(axis=0, dtype=np.uint32)
            for text_bits in np.split(bits, np.cumsum(shingle_counts)[:-1])
        ]
    )
    return np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's ASCII-lowercased word shingles.

    A text shorter than ``shingle_words`` forms a single shingle. A text without words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.chunk_text_arrays(batches, CHUNK_BYTES):
            yield pa.array(_compute_fingerprints(texts, shingle_words))

    return simhash(text)


def _unary_embedding() -> Column:
    """Unary-encode each segment's popcount in its own bits, so Hamming distance equals the counts' Manhattan distance."""
    popcount_sql = (
        f"bit_count(shiftright(fingerprint, {{0}}) & {(1 << SEGMENT_BITS) - 1})"
    )
    unary_sql = f"shiftleft(shiftleft(1L, {popcount_sql}) - 1, {{0}})"
    return F.expr(
        " | ".join(unary_sql.format(shift) for shift in range(0, 64, SEGMENT_BITS))
    )


def _grid_levels(max_distance: int) -> Iterator[list[int]]:
    """Yield the grids' coordinate bitmasks for each level, coarsest first. A grid's children are adjacent in the list."""
    fanout, excluded_shifts = max_distance + 1, [range(0, 64, SEGMENT_BITS)]
    while len(excluded_shifts) * fanout <= MAX_GRIDS and any(excluded_shifts):
        excluded_shifts = [
            sorted(set(shifts) - set(shifts[child::fanout]))
            for shifts in excluded_shifts
            for child in range(fanout)
        ]
        excluded_masks = [
            sum((1 << SEGMENT_BITS) - 1 << shift for shift in shifts)
            for shifts in excluded_shifts
        ]
        yield (~np.array(excluded_masks, np.uint64)).view(np.int64).tolist()


def _assign_grid_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells of bounded size, so that any two within ``max_distance`` share a ``cell``."""
    pending = fingerprints.select(
        "fingerprint", _unary_embedding().alias("counts"), F.lit(0).alias("grid")
    )
    fanout, finalized = max_distance + 1, []
    for level, masks in enumerate(_grid_levels(max_distance)):
        refined = pending.withColumn(
            "grid",
            F.expr(f"explode(sequence(grid * {fanout}, (grid + 1) * {fanout} - 1))"),
        )
        mask = F.from_json(F.lit(str(masks)), "array<long>")[F.col("grid")]
        assigned = refined.withColumn(
            "cell", F.xxhash64(F.lit(level), "grid", F.col("counts").bitwiseAND(mask))
        )
        assigned = materialize(
            with_group_aggregates(assigned, ["cell"], members=F.count("*")), "cells"
        )
        finalized.append(assigned.filter(F.col("members") <= max_cell_size))
        oversized = assigned.filter(F.col("members") > max_cell_size)
        pending = oversized.drop("cell", "members")
        if oversized.isEmpty():
            break
    else:
        num_tiles = F.ceil(2 * F.col("members") / max_cell_size)
        tile = F.pmod(F.xxhash64("fingerprint"), num_tiles)
        replicated = oversized.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        tile_pair = F.xxhash64(
            "cell", F.least(tile, "other"), F.greatest(tile, "other")
        )
        finalized.append(replicated.withColumn("cell", tile_pair).drop("other"))
    return (
        reduce(DataFrame.union, finalized)
        .filter("members > 1")
        .select("cell", "fingerprint", "counts")
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return each node's root, the smallest node in its component."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _range_join(cells: pa.Table, max_distance: int) -> pa.Table:
    cells = cells.sort_by("cell")
    embeddings, fingerprints = (
        cells[name].to_numpy().view(np.uint64) for name in ("counts", "fingerprint")
    )
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    offsets = arrays.run_offsets(cells["cell"].to_numpy())
    remaining_in_cell = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(fingerprints)) - 1
    )
    roots = np.arange(len(nodes))
    rows = np.arange(len(fingerprints))
    for gap in range(1, remaining_in_cell.max() + 1):
        rows = rows[remaining_in_cell[rows] >= gap]
        candidates = rows[
            np.bitwise_count(embeddings[rows] ^ embeddings[rows + gap]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + gap]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def find_connecting_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    cells = _assign_grid_cells(fingerprints, max_distance, max_cell_size)
    num_partitions = max(2, math.ceil(cells.count() / ROWS_PER_PART))
    grouped = cells.withColumn("part", F.pmod("cell", F.lit(num_partitions))).groupBy(
        "part"
    )
    return grouped.applyInArrow(
        lambda partition: _range_join(partition, max_distance), "a long, b long"
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each distinct fingerprint's ``component`` and minimum key."""
    fingerprints = docs.select(
        document_key(),
        fingerprint(sanitized_text(), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_connecting_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left")
    return fingerprints, labelled.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate rows are preserved, and null ids sort last.
    Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints, labelled = _group_by_fingerprint(docs, shingle_words, max_distance)
    components = with_group_aggregates(
        materialize(labelled, "groups"), ["component"], component_id=F.min("key.doc_id")
    )
    rows = fingerprints.select("key.doc_id", "fingerprint")
    joined = salted_join(
        rows, components.select("fingerprint", "component_id"), ["fingerprint"], "inner"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicate_groups`` group, choosing the smallest id."""
    _, labelled = _group_by_fingerprint(docs, shingle_words, max_distance)
    canonical_keys = labelled.groupBy("component").agg(F.min("key").alias("key"))
    # Match the stored key type exactly so the join needs no implicit cast and dropDuplicates can reuse its shuffle.
    join_key = document_key().cast(canonical_keys.schema["key"].dataType).alias("key")
    canonical_docs = docs.select(join_key, pack_row(docs)).join(
        canonical_keys, "key", "left_semi"
    )
    return unpack_row(canonical_docs.dropDuplicates(["key"]))
