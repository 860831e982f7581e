"""Learn a toxicity lexicon and feature weights from a bounded sample of labelled documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.llm import arrays
from regsift.llm.corpus import document_id, sanitized_text
from regsift.llm.lexicon import shared_lexicon
from regsift.llm.toxicity import (
    CHUNK_BYTES,
    PRIOR_BIAS,
    PRIOR_WEIGHTS,
    ToxicityModel,
    normalized,
)
from regsift.workspace import materialize

TERM_LENGTHS = (2, 40)
MIN_PRECISION = 0.8
MIN_LOG_LIKELIHOOD_RATIO = 9.0
STEM_LENGTHS = (4, 5)
MIN_STEM_WORDS = 3
TERMS_PER_EXAMPLE = 6
PRIOR_STRENGTH = 0.3
NEWTON_STEPS = 100


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk, each word's toxic and total document frequency and the ids of toxic examples containing it."""
    for examples in arrays.chunk_text_batches(batches, CHUNK_BYTES):
        words, offsets = arrays.split_words(examples["text"])
        encoded = normalized(words).dictionary_encode()
        example_indices = np.repeat(np.arange(len(examples)), np.diff(offsets))
        pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(examples)
            + example_indices
        )
        word_ids, example_indices = np.divmod(
            pairs[arrays.changes(pairs)], len(examples)
        )
        is_toxic = examples["toxic"].to_numpy()[example_indices] == 1
        toxic_counts = np.bincount(
            word_ids[is_toxic], minlength=len(encoded.dictionary)
        )
        toxic_doc_ids = arrays.to_list_array(
            examples["doc_id"].take(example_indices[is_toxic]),
            arrays.lengths_to_offsets(toxic_counts),
        )
        columns = {
            "word": encoded.dictionary,
            "toxic": toxic_counts,
            "total": np.bincount(word_ids),
            "holders": toxic_doc_ids,
        }
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        yield pa.record_batch(columns).filter(
            (lengths >= TERM_LENGTHS[0]) & (lengths <= TERM_LENGTHS[1])
        )


def _is_predictive(base_rate: float) -> Column:
    """Check whether the ``toxic`` and ``total`` counts meet the precision and log-likelihood ratio thresholds."""
    precision = F.col("toxic") / F.col("total")
    clean_count = F.col("total") - F.col("toxic")
    clean_llr = F.coalesce(
        clean_count * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    llr = F.col("toxic") * F.log(precision / base_rate) + clean_llr
    return (precision >= max(MIN_PRECISION, base_rate)) & (
        llr >= MIN_LOG_LIKELIHOOD_RATIO
    )


def _find_candidate_terms(word_stats: DataFrame, base_rate: float) -> DataFrame:
    """Return words that are predictive individually or when grouped by stem, which captures rare inflections.

    Stem counts exclude the word with the most toxic examples from the toxic count, so that one word
    cannot qualify the whole stem.
    """
    stems = F.array_distinct(
        F.array(*[F.substring("word", 1, length) for length in STEM_LENGTHS])
    )
    stemmed = word_stats.withColumn("stem", F.explode(stems))
    adjusted_counts = [
        (F.sum(name) - F.max("toxic")).alias(name) for name in ("toxic", "total")
    ]
    stem_stats = stemmed.groupBy("stem").agg(
        F.count("*").alias("words"), *adjusted_counts
    )
    predictive_stems = stem_stats.filter(
        (F.col("words") >= MIN_STEM_WORDS) & _is_predictive(base_rate)
    )
    stem_matches = stemmed.filter(
        F.col("toxic") >= MIN_PRECISION * F.col("total")
    ).join(predictive_stems, "stem", "left_semi")
    return (
        word_stats.filter(_is_predictive(base_rate))
        .unionByName(stem_matches.drop("stem"))
        .select("word", "holders")
    )


def _select_covering_terms(doc_ids_by_word: dict[str, list[int]]) -> tuple[str, ...]:
    """Greedily select candidates, most frequent first, that cover an example with under ``TERMS_PER_EXAMPLE`` terms.

    Every rare word in a heavily duplicated toxic text looks predictive. This limits how many are selected.
    """
    terms, coverage = [], Counter()
    for word in sorted(
        doc_ids_by_word, key=lambda word: (-len(doc_ids_by_word[word]), word)
    ):
        if any(
            coverage[doc_id] < TERMS_PER_EXAMPLE for doc_id in doc_ids_by_word[word]
        ):
            terms.append(word)
            coverage.update(doc_ids_by_word[word])
    return tuple(sorted(terms))


def _find_benign_near_matches(
    word_stats: DataFrame, terms: tuple[str, ...]
) -> tuple[str, ...]:
    """Return near matches of terms found in several clean examples. Those seen once still match, like unseen ones."""

    @F.arrow_udf("long")
    def compute_edit_distances(batch: pa.Array) -> pa.Array:
        return pa.array(shared_lexicon(terms).edits(batch))

    near_matches = word_stats.filter("total - toxic >= 2 AND total > 2 * toxic").filter(
        compute_edit_distances("word") > 0
    )
    return tuple(sorted(row.word for row in near_matches.select("word").collect()))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards the prior, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + PRIOR_STRENGTH * (
            (weights - prior) ** 2
        ).sum() / 2

    weights = prior
    for _ in range(NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train a model on only the documents in ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds both the broadcast
    labels and the data collected to the driver. Label rows containing a null are ignored. An id with
    several labels is toxic if any of them is, and an id with several texts counts once, using the
    lexicographically greatest. With no examples, the model has no terms and the prior weights.
    """
    valid_labels = labels.select(document_id(), F.col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select(document_id(), sanitized_text()).join(
        F.broadcast(sample), "doc_id"
    )
    examples = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), "examples"
    )
    total_count, toxic_count = examples.select(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()

    partial_counts = examples.mapInArrow(
        _count_words, "word string, toxic long, total long, holders array<long>"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "total")]
    toxic_doc_ids = F.flatten(F.collect_list("holders"))
    word_stats = materialize(
        partial_counts.groupBy("word").agg(*sums, toxic_doc_ids.alias("holders")),
        "words",
    )
    terms = _select_covering_terms(
        dict(
            _find_candidate_terms(
                word_stats, (toxic_count + 1) / (total_count + 2)
            ).collect()
        )
    )
    model = ToxicityModel(terms, _find_benign_near_matches(word_stats, terms))

    featurized = examples.select(
        "doc_id", "toxic", model.evidence(F.col("text")).alias("evidence")
    )
    table = (
        featurized.select("doc_id", "toxic", "evidence.*").toArrow().sort_by("doc_id")
    )
    features = np.column_stack(
        [
            *[np.log1p(table[name].to_numpy()) for name in PRIOR_WEIGHTS],
            np.ones(len(table)),
        ]
    )
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_BIAS])
    # Learn the misspelling weight as an offset from the exact-match weight, so it tracks it if no example has misspellings.
    basis = np.eye(len(prior))
    feature_names = list(PRIOR_WEIGHTS)
    basis[feature_names.index("n_misspelled"), feature_names.index("n_exact")] = 1
    coefficients = _fit_logistic_regression(
        features @ basis, table["toxic"].to_numpy(), np.linalg.solve(basis, prior)
    )
    *weights, bias = (basis @ coefficients).tolist()
    return replace(model, weights=tuple(weights), bias=bias)
