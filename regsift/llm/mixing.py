"""Temperature-based source mixing, sampled by permuting blocks within per-source token budgets.

A source's weight is its share of all tokens raised to an exponent, then normalized. An exponent of 1
keeps the corpus distribution, and 0 weights all sources equally. Bisection finds the exponent that meets
the target evenness, subject to the limit on how often the smallest source may be repeated.

Each source's documents are hashed into blocks. The blocks are permuted for each epoch, and the
resulting stream is truncated at the source's budget. With about sqrt(n) blocks per source, no running
sum covers much more than sqrt(n) rows, regardless of source size.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsift.llm.corpus import WORD, pack_row, document_key, unpack_row, sanitized_text
from regsift.operators.skew import lookup_join
from regsift.workspace import materialize

BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Constraints for a source mix. ``max_epochs`` takes precedence over ``evenness`` when they conflict.

    ``evenness`` is the normalized entropy of the weights. ``max_epochs`` caps the number of passes
    over any source. ``size`` is the token budget as a multiple of the corpus's token count.
    """

    evenness: float = 0.95
    max_epochs: float = 4.0
    size: float = 1.0

    def __post_init__(self):
        if not (0 <= self.evenness <= 1 and 0 < self.size <= self.max_epochs):
            raise ValueError(
                "evenness must be from 0 to 1, and size above 0 and at most max_epochs"
            )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate. ``safe`` must satisfy it."""
    if predicate(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def choose_exponent(
    source_counts_by_size: Mapping[int, int], target: MixTarget
) -> float:
    """Choose the sampling exponent, given a mapping from token count to number of sources."""
    sizes, counts = np.array(sorted(source_counts_by_size.items()), np.float64).T
    shares = sizes / (sizes @ counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def meets_evenness(exponent: float) -> bool:
        return -(
            weights(exponent) * np.log(weights(exponent))
        ) @ counts >= target.evenness * np.log(counts.sum())

    def within_epoch_limit(exponent: float) -> bool:
        return target.size * (weights(exponent) / shares).max() <= target.max_epochs

    return max(
        _bisect(meets_evenness, safe=0.0, wanted=1.0),
        _bisect(within_epoch_limit, safe=1.0, wanted=0.0),
    )


def compute_source_budgets(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``weight`` and token ``budget`` columns to a DataFrame with one ``source_tokens`` row per source."""
    # Safe to collect: distinct sizes sum to at most the corpus size, so there are fewer than sqrt(2 * tokens).
    histogram = dict(sources.groupBy("source_tokens").count().collect()) or {1: 1}
    exponent = choose_exponent(histogram, target)
    total, norm = (
        math.fsum(count * size**power for size, count in histogram.items())
        for power in (1, exponent)
    )
    weighted = sources.withColumn("weight", F.pow("source_tokens", exponent) / norm)
    return weighted.withColumn(
        "budget", F.round(F.col("weight") * total * target.size).cast("long")
    )


def _token_offset(tokens: str, window) -> Column:
    return F.sum(tokens).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(tokens)


def _schedule_blocks(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return each sampled block with its source's ``budget`` and the epoch and token offset of each occurrence."""
    sources = blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens"))
    budgeted = lookup_join(
        blocks, compute_source_budgets(sources, target), ["source"], "inner"
    )
    block_epochs = budgeted.withColumn(
        "epoch", F.expr("explode(sequence(0, int(budget DIV source_tokens)))")
    )
    window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"
    )
    first_token = F.col("epoch") * F.col("source_tokens") + _token_offset(
        "block_tokens", window
    )
    within_budget = block_epochs.withColumn("first_token", first_token).filter(
        "first_token < budget"
    )
    starts = F.collect_list(F.struct("epoch", "first_token"))
    return within_budget.groupBy("source", "block").agg(
        F.max("budget").alias("budget"), starts.alias("turns")
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row once per time it is sampled, with ``n_tokens``, ``epoch`` and ``position``.

    ``tokens`` is a document's token count and defaults to its word count. Documents are sampled whole, so
    a source exceeds its budget by less than one document, and without replacement within each epoch.
    ``position`` runs from 0 to 1 across each source's budget, so sorting by it interleaves the sources.

    Rows with no tokens, such as null or empty texts, are never sampled. A null source is treated as its own
    source. Duplicate rows and rows with null ids count as documents. Empty input yields an empty result.
    """
    tokens = F.regexp_count(sanitized_text(), F.lit(WORD)) if tokens is None else tokens
    source = F.to_json(F.array(F.col("source").cast("string")))
    doc_hash = F.xxhash64(F.lit(seed), document_key())
    # Pass input columns through individually so that unused ones can be pruned before the shuffle.
    passthrough_cols = {f"_{i}": name for i, name in enumerate(docs.columns)}
    rows = docs.select(
        *[
            pack_row(docs)[name].alias(alias)
            for alias, name in passthrough_cols.items()
        ],
        source.alias("source"),
        F.pmod(doc_hash, F.lit(math.isqrt(docs.count()) + 1)).alias("block"),
        doc_hash.alias("shuffled"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    blocks = (
        rows.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .filter("block_tokens > 0")
    )
    schedule = _schedule_blocks(materialize(blocks, "blocks"), target, seed)

    block_window = Window.partitionBy("source", "block").orderBy("shuffled")
    with_offsets = rows.withColumn(
        "lead", _token_offset("n_tokens", block_window)
    ).filter("n_tokens > 0")
    candidates = with_offsets.join(schedule, ["source", "block"]).select(
        "*", F.inline("turns")
    )
    sampled = candidates.withColumn(
        "position", F.expr("(first_token + lead) / budget")
    ).filter("position < 1")
    row = F.struct(
        *[F.col(alias).alias(name) for alias, name in passthrough_cols.items()]
    )
    return unpack_row(sampled.withColumn("row", row), "n_tokens", "epoch", "position")
