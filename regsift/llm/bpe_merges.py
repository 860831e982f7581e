"""BPE merge table for verifying candidate tokens and applying exact merges.

Tokens for many words are stored in *slots*, one per byte: the token id at its first byte, and -1 elsewhere.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from regsift.llm import arrays


class MergeTable:
    """Merge rules in rank order, as rows of (left token, right token, merged token)."""

    def __init__(self, merges: np.ndarray, size: int):
        self.size, self.never = size, len(merges)
        self.left, self.right, self.made = merges.T
        self.pairs = pd.Index(self.left * size + self.right)
        self.made_at = np.full(size, -1)
        self.made_at[self.made] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if (self.made_at[self.made] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, from tokens made earlier"
            )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the sentinel ``never`` if it has no merge rule."""
        ranks = self.pairs.get_indexer(left * self.size + right)
        return np.where(ranks < 0, self.never, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent token pairs whose bytes encode back to the same two tokens.

        Merges are undone in reverse rank order. A pair is incompatible if, at any step, the two subtokens
        at the boundary would have merged with each other before either merged into its parent token.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = self.never
        while len(pair_idx):
            crosses_boundary = self.ranks(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pair_idx = pair_idx[pending]
            left_rank = left_rank[pending]
            right_rank = right_rank[pending]
            # Equal ranks merge left to right, so a boundary merge wins a tie with the right token but not the left.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left_rank], left[pending])
            right = np.where(undo_left, right[pending], self.left[right_rank])
        return is_compatible

    def merge_short_words(
        self, slots: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the single-byte tokens of many words in place, applying one merge per word per vectorized pass."""
        positions = arrays.concat_ranges(starts, lengths)
        is_last = np.zeros(len(slots), bool)
        is_last[starts + lengths - 1] = True

        def ranks_at(indices: np.ndarray) -> np.ndarray:
            ranks = self.ranks(
                slots[positions[indices]],
                slots[positions.take(indices + 1, mode="wrap")],
            )
            return np.where(is_last[positions[indices]], self.never, ranks)

        ranks = ranks_at(np.arange(len(positions)))
        while len(positions):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)),
                arrays.lengths_to_offsets(lengths)[:-1],
            )
            can_merge = best >> 32 < self.never
            merge_idx = best[can_merge] & 0xFFFFFFFF
            left = positions[merge_idx]
            right = positions[merge_idx + 1]
            slots[left], slots[right], is_last[left] = (
                self.made[best[can_merge] >> 32],
                -1,
                is_last[right],
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1], ranks[merge_idx] = False, -1
            positions, ranks, lengths = (
                positions[keep_mask],
                ranks[keep_mask],
                lengths[can_merge] - 1,
            )
            merge_idx = np.flatnonzero(ranks < 0)
            ranks[merge_idx], ranks[merge_idx - 1] = ranks_at(merge_idx), ranks_at(
                merge_idx - 1
            )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def merge_long_word(self, slots: np.ndarray) -> None:
        """Merge the single-byte tokens of one word in place, using a heap to avoid quadratic time."""
        tokens, end = slots.tolist(), len(slots)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == end:
                return self.never
            return self._rank_of_pair.get(
                tokens[pos] * self.size + tokens[next_pos[pos]], self.never
            )

        heap = sorted(zip(self.ranks(slots[:-1], slots[1:]).tolist(), range(end)))
        while heap and heap[0][0] < self.never:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self.made[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        slots[:] = tokens
