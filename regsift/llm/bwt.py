"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
derives longest common prefix (LCP) lengths from its passes as in Egidi and Manzini, "Lightweight BWT and
LCP merging via the Gap algorithm" (2017). There are two optimizations: symbols are ``SYMBOL_BYTES`` bytes
wide, so each pass advances that many bytes, and suffixes are sorted only up to the minimum repeat length.
"""

from dataclasses import dataclass

import numpy as np

from regsift.llm.arrays import changes, lengths_to_offsets, stable_sort

SYMBOL_BYTES = 5


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT of a shard as a cyclic string: its sorted ``suffixes`` and the symbol ``preceding`` each one."""

    suffixes: np.ndarray
    preceding: np.ndarray

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping: for each row, the row of the suffix that starts one symbol earlier."""
        lf_mapping = np.empty(len(self.preceding), np.int32)
        lf_mapping[stable_sort(self.preceding)[1]] = np.arange(
            len(lf_mapping), dtype=np.int32
        )
        return lf_mapping


def compute_bwt(text: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard's bytes, sorting suffixes by their first ``depth`` bytes."""
    symbols = np.zeros(len(text), np.int64)
    for shift in range(SYMBOL_BYTES):
        symbols <<= 8
        symbols |= np.roll(text, -shift)
    keys, suffixes = stable_sort(symbols)
    ranks = np.empty(len(text), np.int64)
    sorted_depth = SYMBOL_BYTES
    while sorted_depth < depth:
        ranks[suffixes] = np.cumsum(changes(keys))
        step = min(sorted_depth, depth - sorted_depth)
        keys, suffixes = stable_sort(ranks * (len(text) + 1) + np.roll(ranks, -step))
        sorted_depth += step
    return BurrowsWheelerTransform(suffixes, np.roll(symbols, SYMBOL_BYTES)[suffixes])


def merge(
    shards: list[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the concatenated shards and each suffix's LCP length with its predecessor.

    The interleave maps each position in the merged order to a shard row. Each pass stable-sorts it by
    preceding symbol, extending the sorted depth by one symbol. Adjacent suffixes that first differ in
    a pass share the prefix covered by earlier passes. LCP lengths are in bytes, rounded down to whole
    symbols and capped at ``depth``. The original shard texts are not read.
    """
    offsets = lengths_to_offsets([len(shard.suffixes) for shard in shards]).tolist()
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping = np.concatenate(
        [shard.last_to_first() + offset for shard, offset in zip(shards, offsets)]
    )
    interleave = np.arange(len(preceding), dtype=np.int32)
    block_ids = np.zeros(len(preceding), np.int32)
    lcp_symbols = np.zeros(len(preceding), np.int16)
    for _ in range(depth // SYMBOL_BYTES):
        symbols, order = stable_sort(preceding.take(interleave))
        interleave = lf_mapping.take(interleave).take(order)
        boundaries = changes(symbols, block_ids.take(order))
        np.cumsum(boundaries, out=block_ids)
        lcp_symbols += ~boundaries
    suffixes = np.concatenate(
        [shard.suffixes + offset for shard, offset in zip(shards, offsets)]
    )
    return suffixes.take(interleave), lcp_symbols * SYMBOL_BYTES
