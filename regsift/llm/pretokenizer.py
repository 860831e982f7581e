r"""Vectorized pre-tokenization: split batches of texts into the words that byte-level BPE operates on.

Word boundaries match ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but are derived from the classes of adjacent characters instead of matching one word at a time.
"""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from regsift.llm import arrays

UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


def _classify_char(char: str) -> int:
    """Classify a character with the tokenizers library, since Python may use a different Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_by_sample = {"a": LETTER, "1": NUMBER, "!": OTHER}
    return next(
        (
            char_class
            for sample, char_class in class_by_sample.items()
            if len(split(sample + char)) == 1
        ),
        SPACE,
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    classes = _char_class_cache.take(code_points)
    if classes.all():
        return classes
    for code_point in np.unique(code_points[classes == UNKNOWN]).tolist():
        _char_class_cache[code_point] = _classify_char(chr(code_point))
    return _char_class_cache.take(code_points)


def _find_word_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a word, given a mask of those that start a text."""
    classes = _classify_code_points(code_points)
    is_word_start = arrays.changes(classes) | is_text_start
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(code_points)]
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        ends = matches + len(contraction)
        is_word_start[matches + 1] = False
        is_word_start[ends[ends < len(code_points)]] = True
    return is_word_start


def _find_special_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if any(token in raw for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in pattern.finditer(raw, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of words and each text's offsets into it. Each special token is a separate word."""
    data, offsets = arrays.to_flat_bytes(texts)
    raw = data.tobytes()
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.int32)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    spans = np.searchsorted(
        char_offsets, _find_special_spans(raw, offsets, special_tokens)
    )
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = is_text_start[
        spans.ravel()
    ] = True
    is_word_start = _find_word_starts(code_points, is_text_start[:-1])
    is_word_start[
        arrays.concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)
    ] = False
    word_offsets = char_offsets.take(np.flatnonzero(np.append(is_word_start, True)))
    return arrays.to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )
