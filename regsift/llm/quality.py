"""Document quality filtering with two fixed rules and outlier detection per language and source.

Each document is represented by a feature vector of transformed text statistics. It is rejected if its
Mahalanobis distance from its group's robust estimate is too large. Everything runs as DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.llm import robust_covariance
from regsift.llm.corpus import pack_row, document_key, unpack_row, sanitized_text
from regsift.llm.text_statistics import text_statistics
from regsift.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Feature expressions and their minimum standard deviations in any group. Most prose has no symbols
# or repeats, so without this floor a single occurrence would make a document an outlier.
FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def _quality_key_columns() -> list[Column]:
    """Return the key columns that determine a document's quality result."""
    origin = F.struct(
        *[F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    )
    return [document_key(), origin.alias("origin")]


def _scope_columns() -> list[Column]:
    """Return a document's grouping keys, most specific first: language and source, language, corpus."""
    return [
        F.to_json(F.slice(F.array("origin.lang", "origin.source"), 1, depth))
        for depth in (2, 1, 0)
    ]


def _with_quality_flags(
    docs: DataFrame, false_positive_rate: float, min_group_size: int
) -> DataFrame:
    stats = materialize(
        docs.select(
            *_quality_key_columns(),
            F.inline(F.array(text_statistics(sanitized_text()))),
        ),
        "statistics",
    )
    rows = stats.selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        f"if(base_failed, NULL, array({', '.join(FEATURE_SCALES)})) AS point",
    )
    features = rows.filter("NOT base_failed").select(
        F.explode(F.array(*_scope_columns())).alias("scope"), "point"
    )
    estimates = robust_covariance.fit(
        features, list(FEATURE_SCALES.values()), min_group_size
    )

    num_estimates = estimates.count()
    distance = F.sqrt(robust_covariance.squared_distance(len(FEATURE_SCALES)))
    rows = rows.withColumn("distance", F.lit(None).cast("double"))
    for scope in _scope_columns():
        rows = robust_covariance.with_estimates(
            rows.withColumn("scope", scope), estimates, num_estimates, "left"
        )
        rows = rows.withColumn("distance", F.coalesce("distance", distance)).drop(
            "scope", "estimate"
        )
    threshold = (
        robust_covariance.chi_square_quantile(
            1 - false_positive_rate, len(FEATURE_SCALES)
        )
        ** 0.5
    )
    return rows.withColumn(
        "kept",
        ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= threshold),
    ).drop("point")


def evaluate_quality(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_group_size: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` fields, ``base_failed``, robust ``distance`` and ``kept``.

    A text fails the base rules if it has under 50 words or over half of them repeat; null and empty
    texts fail. Estimates are fitted on the distinct feature vectors of the remaining rows.
    ``false_positive_rate`` is the fraction of normally distributed data that would be rejected.

    A group with fewer than ``min_group_size`` such vectors falls back to the language-level estimate,
    then the corpus-level one. If the corpus is also too small, the distance is null and only the base
    rules apply. A null language or source is treated as a regular grouping value. Other columns are
    ignored, and empty input gives an empty result.
    """
    return (
        _with_quality_flags(docs, false_positive_rate, min_group_size)
        .select("key.doc_id", "*")
        .drop("key", "origin")
    )


def keep_good_documents(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_group_size: int = 50
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    rejected = _with_quality_flags(docs, false_positive_rate, min_group_size).filter(
        "NOT kept"
    )
    return unpack_row(
        docs.select(*_quality_key_columns(), pack_row(docs)).join(
            rejected, ["key", "origin"], "left_anti"
        )
    )
