"""Lexicon-based toxicity scoring, with fuzzy matching for misspellings and context features for each hit.

Hits inside quotation marks or after a reporting word are counted separately, to distinguish quoting
an insult from using it. Hits near a second-person pronoun or another hit get extra weight.
A logistic model converts these counts to a score. ``toxicity_training`` learns the terms and weights.
"""

import json
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift import files
from regsift.llm import arrays
from regsift.llm.corpus import pack_row, unpack_row, sanitized_text
from regsift.llm.lexicon import NO_MATCH, shared_lexicon

CHUNK_BYTES = 2 << 20
CONTEXT_WORDS = 8
REPORTING_WINDOW_WORDS = 3

OPENING_QUOTES = list("\"'“‘„«")
CLOSING_QUOTES = list("\"'”’“»")
PUNCTUATION = string.punctuation + "“”‘’„«»¡¿…"
# Reported-speech markers and second-person words in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says wrote called quote quoted word term slur sagte nannte wort zitat écrit mot terme dijo llamó palabra"
).split()
SECOND_PERSON_WORDS = (
    "you your you're yourself du dich dir dein tu toi vous tú usted eres".split()
)

# Per-document count features and their prior weights, applied to log(1 + count).
PRIOR_WEIGHTS = {
    "n_exact": 4.0,
    "n_misspelled": 3.0,
    "n_quoted": 0.0,
    "n_addressed": 2.0,
    "n_clustered": 0.5,
    "n_words": 0.0,
}
PRIOR_BIAS = -3.0


def normalized(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation to match the lexicon's format."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def _is_in(values: pa.Array, value_set) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, values.type)).to_numpy(
        zero_copy_only=False
    )


def _distances_to_marked_words(
    mask: np.ndarray,
    backward_from: np.ndarray,
    forward_from: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
):
    """Return the backward and forward distances to the nearest marked word in ``[start, end)``, or infinity if none."""
    marked = np.concatenate([[-1], np.flatnonzero(mask), [len(mask)]])
    before = marked[np.searchsorted(marked, backward_from, "right") - 1]
    after = marked[np.searchsorted(marked, forward_from)]
    return np.where(before >= start, backward_from - before, np.inf), np.where(
        after < end, after - forward_from, np.inf
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Normalized ``terms``, a ``harmless`` allowlist of benign words that resemble them, and the feature weights."""

    terms: tuple[str, ...]
    harmless: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    bias: float = PRIOR_BIAS

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, so its terms can be reviewed and edited."""
        content = asdict(self) | {"weights": dict(zip(PRIOR_WEIGHTS, self.weights))}
        files.write_text(spark, path, json.dumps(content, ensure_ascii=False, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``, normalizing any manually added words."""
        content = json.loads(files.read_text(spark, path))
        terms, allowlist = (
            normalized(pa.array(content[name], pa.string()))
            for name in ("terms", "harmless")
        )
        weights = tuple(content["weights"][name] for name in PRIOR_WEIGHTS)
        return cls(
            tuple(filter(None, terms.to_pylist())),
            tuple(allowlist.to_pylist()),
            weights,
            content["bias"],
        )

    def _count(self, texts: pa.Array) -> pa.Array:
        words, offsets = arrays.split_words(texts)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        normalized_vocab = normalized(vocabulary)
        edit_distances = np.where(
            _is_in(normalized_vocab, self.harmless),
            NO_MATCH,
            shared_lexicon(self.terms).edits(normalized_vocab),
        )[word_ids]
        hits = np.flatnonzero(edit_distances != NO_MATCH)
        text_indices = arrays.find_segment_indices(offsets, hits)
        bounds = offsets[text_indices], offsets[text_indices + 1]

        def distances_to(vocab_mask: np.ndarray):
            return _distances_to_marked_words(vocab_mask[word_ids], hits, hits, *bounds)

        opens_quote = _is_in(
            pc.utf8_slice_codeunits(pc.utf8_ltrim(vocabulary, "(["), 0, 1),
            OPENING_QUOTES,
        )
        closes_quote = _is_in(
            pc.utf8_slice_codeunits(pc.utf8_rtrim(vocabulary, ".,;:!?)]"), -1),
            CLOSING_QUOTES,
        )
        prev_open_dist, (prev_close_dist, next_close_dist) = distances_to(opens_quote)[
            0
        ], _distances_to_marked_words(closes_quote[word_ids], hits - 1, hits, *bounds)
        in_quotes = (prev_open_dist <= np.minimum(prev_close_dist, CONTEXT_WORDS)) & (
            next_close_dist <= CONTEXT_WORDS
        )
        is_addressed = (
            np.minimum(*distances_to(_is_in(normalized_vocab, SECOND_PERSON_WORDS)))
            <= CONTEXT_WORDS
        )
        is_quoted = (
            in_quotes
            | (
                distances_to(_is_in(normalized_vocab, REPORTING_WORDS))[0]
                <= REPORTING_WINDOW_WORDS
            )
            & ~is_addressed
        )
        is_clustered = (
            np.minimum(
                *_distances_to_marked_words(
                    edit_distances != NO_MATCH, hits - 1, hits + 1, *bounds
                )
            )
            < CONTEXT_WORDS
        )
        feature_masks = {
            "n_exact": ~is_quoted & (edit_distances[hits] == 0),
            "n_misspelled": ~is_quoted & (edit_distances[hits] > 0),
            "n_quoted": is_quoted,
            "n_addressed": ~is_quoted & is_addressed,
            "n_clustered": ~is_quoted & is_clustered,
        }
        counts = [
            np.bincount(text_indices[mask], minlength=len(texts))
            for mask in feature_masks.values()
        ]
        return pa.StructArray.from_arrays(
            [*counts, np.diff(offsets)], [*feature_masks, "n_words"]
        )

    def evidence(self, text: Column) -> Column:
        """Return a struct of the feature counts listed in ``PRIOR_WEIGHTS``, computed over the full text."""

        @F.arrow_udf(", ".join(f"{name} long" for name in PRIOR_WEIGHTS))
        def count_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._count, arrays.chunk_text_arrays(batches, CHUNK_BYTES))

        return count_hits(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``evidence`` (the text's feature counts) and a ``score`` from 0 to 1 based only on those counts.

    Null and empty texts are scored with all counts at zero. Duplicate rows are each scored, and empty
    input returns an empty result. Requires no shuffle.
    """
    features = docs.select(
        pack_row(docs), model.evidence(sanitized_text()).alias("evidence")
    )
    logit = sum(
        weight * F.log1p(f"evidence.{name}")
        for name, weight in zip(PRIOR_WEIGHTS, model.weights)
    )
    return unpack_row(
        features.withColumn("score", 1 / (1 + F.exp(-logit - model.bias))),
        "evidence",
        "score",
    )
