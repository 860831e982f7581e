"""Byte-level BPE encoding and decoding, using speculative matching with verification.

A token sequence is a word's BPE encoding if and only if all adjacent pairs are compatible. Greedy
longest match proposes tokens, a vectorized check verifies the pairs, and only words that fail fall
back to pairwise merging. The ids match those of the tokenizers library for the same file.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from regsift.llm import arrays
from regsift.llm.bpe_merges import MergeTable
from regsift.llm.pretokenizer import pretokenize

DEFAULT_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 2 << 20
REMEMBERED_WORDS = 400_000
# Greedy matches for longer words almost always fail verification, so those words are merged directly.
LONG_WORD_BYTES = 96

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    options += [
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or any(options):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a tokenizers JSON file. It is serialized with the task closure."""

    def __init__(self, path: str | None = None):
        """Load the tokenizer from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                "utf-8"
            )
        )
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
        )
        ids = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | self.specials).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self.merges = MergeTable(merges.reshape(-1, 3), len(self.tokens))
        self._build_trie(self._reachable(ids) | self.specials)

    def _reachable(self, ids: dict[bytes, int]) -> dict[bytes, int]:
        """Return the tokens whose bytes merge back into the same token. Only these can appear in an encoding."""
        data, offsets = arrays.to_flat_bytes(pa.array(list(ids)))
        slots = self.byte_ids[data]
        self.merges.merge_short_words(slots, offsets[:-1], np.diff(offsets))
        return {
            token: id_
            for (token, id_), first_id in zip(ids.items(), slots[offsets[:-1]])
            if first_id == id_
        }

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        """Build the token trie. Edge n leads to node n and is keyed by parent node and byte. The root is -1."""
        prefixes = dict.fromkeys(
            token[:length] for token in ids for length in range(1, len(token) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.trie_edges = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in nodes]
        )
        self.trie_tokens = np.array([ids.get(prefix, -1) for prefix in nodes])

    def propose(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Tokenize the given words by greedy longest match and return the token slots."""
        slots = np.full(len(data), -1)
        while len(starts):
            match_ends = starts.copy()
            word_idx = np.arange(len(starts))
            nodes = np.full(len(starts), -1)
            cursors = starts
            while len(word_idx):
                nodes = self.trie_edges.get_indexer(nodes * 256 + data[cursors])
                tokens = self.trie_tokens[nodes]
                cursors = cursors + 1
                matched = np.flatnonzero((nodes >= 0) & (tokens >= 0))
                slots[starts[word_idx[matched]]], match_ends[word_idx[matched]] = (
                    tokens[matched],
                    cursors[matched],
                )
                active = np.flatnonzero((nodes >= 0) & (cursors < stops[word_idx]))
                word_idx = word_idx[active]
                nodes = nodes[active]
                cursors = cursors[active]
            starts = match_ends[match_ends < stops]
            stops = stops[match_ends < stops]
        return slots

    def refuted(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words that contain incompatible adjacent tokens."""
        positions = np.flatnonzero(slots >= 0)
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[positions]
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_compatible = self.merges.compatible(
            slots[positions[pair_idx]], slots[positions[pair_idx + 1]]
        )
        return (
            np.bincount(word_idx[pair_idx[~is_compatible]], minlength=len(offsets) - 1)
            > 0
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids."""
        data, offsets = arrays.to_flat_bytes(words)
        starts = offsets[:-1]
        stops = offsets[1:]
        lengths = np.diff(offsets)
        is_long = lengths > max([LONG_WORD_BYTES, *map(len, self.specials)])
        slots = self.propose(data, starts[~is_long], stops[~is_long])
        failed = self.refuted(slots, offsets)
        slots = np.where(
            np.repeat(failed | is_long, lengths), self.byte_ids[data], slots
        )
        self.merges.merge_short_words(slots, starts[failed], lengths[failed])
        for start, stop in zip(starts[is_long], stops[is_long]):
            self.merges.merge_long_word(slots[start:stop])
        return arrays.to_list_array(
            slots[slots >= 0].astype(np.int32),
            arrays.lengths_to_offsets(slots >= 0)[offsets],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, offsets = arrays.to_flat_bytes(self.tokens.take(valid_ids).fill_null(b""))
        raw = arrays.to_binary_array(
            data,
            offsets[
                arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )


class Encoder:
    """Encodes successive chunks of texts, keeping a bounded cache of encoded words across chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        words, offsets = pretokenize(texts, self.vocabulary.specials)
        indexed = pa.concat_arrays([self.words, words]).dictionary_encode()
        encodings = pa.concat_arrays(
            [
                self.ids,
                self.vocabulary.encode_words(indexed.dictionary[len(self.words) :]),
            ]
        )
        ids = pc.take(encodings, indexed.indices[len(self.words) :])
        self.words, self.ids = (
            indexed.dictionary[:REMEMBERED_WORDS],
            encodings[:REMEMBERED_WORDS],
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids, without truncation. Null and empty texts yield an empty array.

    No special tokens are added, but any that appear in the text map to their ids. Rows are encoded
    independently and without a shuffle, so duplicate rows and other columns do not affect the result.
    """

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in arrays.chunk_text_arrays(batches, CHUNK_BYTES):
            yield arrays.to_list_array(*encoder.encode(texts))

    return bpe_encode(F.make_valid_utf8(text))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def bpe_decode(batch: pa.Array) -> pa.Array:
        return vocabulary.decode(batch)

    return bpe_decode(ids)
