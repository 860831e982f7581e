"""Fuzzy lexicon lookup using Levenshtein automata intersected with a trie of terms.

Each state is a set of trie nodes, each with the minimum edit distance needed to reach it. A branch
is pruned when none of its terms allows that many edits. States are built lazily and their transitions
are cached, so once the cache is warm a word costs one table lookup per character.
"""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regsift.llm import arrays

NO_MATCH = -1
DEAD, START = 0, 1
REMEMBERED_STATES = 100_000


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class Lexicon:
    """A trie of terms and its lazily built intersection with Levenshtein automata."""

    def __init__(self, terms: Iterable[str]):
        self.children = [{}]
        self.allowance = [0]
        self.ending = {}
        for term in terms:
            path = [0]
            for character in term:
                path.append(
                    self.children[path[-1]].setdefault(
                        ord(character), len(self.children)
                    )
                )
                if path[-1] == len(self.children):
                    self.children.append({})
                    self.allowance.append(0)
            self.ending[path[-1]] = allowed_edits(term)
            for node in path:
                self.allowance[node] = max(self.allowance[node], allowed_edits(term))
        # The last symbol is a sentinel for all characters that do not occur in the lexicon.
        self.alphabet = np.array(
            [
                *sorted({codepoint for edges in self.children for codepoint in edges}),
                1 << 30,
            ]
        )
        self._forget()

    def _forget(self) -> None:
        self.states, self.numbers, self.verdicts = [], {}, []
        self.transitions = np.full((64, len(self.alphabet)), -1, np.int32)
        self._number([])
        self._number([(0, 0)])

    def _number(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the given (node, edits) pairs and all pairs reachable by deletions."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.allowance[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self.children[node].values()
                ]
        state = tuple(sorted(min_edits.items()))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            match_distances = [
                edits for node, edits in state if edits <= self.ending.get(node, -1)
            ]
            self.verdicts.append(min(match_distances, default=NO_MATCH))
            if len(self.states) > len(self.transitions):
                self.transitions = np.concatenate(
                    [self.transitions, np.full_like(self.transitions, -1)]
                )
        return self.numbers[state]

    def _follow(self, state: int, codepoint: int) -> int:
        frontier = [(node, edits + 1) for node, edits in self.states[state]]
        for node, edits in self.states[state]:
            frontier += [
                (child, edits + (label != codepoint))
                for label, child in self.children[node].items()
            ]
        return self._number(frontier)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self.transitions[states, symbols] < 0
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            next_state = self._follow(state, int(self.alphabet[symbol]))
            self.transitions[state, symbol] = next_state
        return self.transitions[states, symbols]

    def edits(self, words: pa.Array) -> np.ndarray:
        """Return each word's minimum edit distance to a term within that term's limit, or ``NO_MATCH``."""
        if len(self.states) > REMEMBERED_STATES:
            self._forget()
        codepoints = np.frombuffer(
            arrays.to_flat_bytes(words)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        cursors = offsets[:-1].copy()
        states = np.full(len(words), START)
        active = np.flatnonzero(cursors < offsets[1:])
        while len(active):
            chars = codepoints[cursors[active]]
            symbols = np.searchsorted(self.alphabet, chars)
            states[active] = self._step(
                states[active], np.where(self.alphabet[symbols] == chars, symbols, -1)
            )
            cursors[active] += 1
            active = active[
                (states[active] != DEAD) & (cursors[active] < offsets[active + 1])
            ]
        return np.array(self.verdicts)[states]


@lru_cache(maxsize=1)
def shared_lexicon(terms: tuple[str, ...]) -> Lexicon:
    """Return a lexicon cached per process, so later tasks reuse the transitions computed by earlier ones."""
    return Lexicon(terms)
