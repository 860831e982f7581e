"""Predict a company's industry from the words in its name."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.operators.skew import lookup_join, salted_join
from regsift.workspace import materialize

# Smoothing pseudo-count per word, distributed by the class priors so that rare words carry little weight.
PRIOR_NAMES = 5


def find_common_industries(companies: DataFrame, min_percent: int = 1) -> list[str]:
    """Return industries covering at least ``min_percent`` of companies (at most 100 / ``min_percent`` values)."""
    counts = companies.filter(F.isnotnull("industry")).groupBy("industry").count()
    common = counts.filter(F.col("count") * 100 >= companies.count() * min_percent)
    return sorted(row.industry for row in common.collect())


def with_split(companies: DataFrame, classes: list[str]) -> DataFrame:
    """Add ``split``: missing, other (not in ``classes``), test (about 20%, chosen by name length) or train."""
    return companies.withColumn(
        "split",
        F.when(F.isnull("industry"), "missing")
        .when(~F.col("industry").isin(classes), "other")
        .when(F.length("entity_name") % 5 == 0, "test")
        .otherwise("train"),
    )


def _explode_words(companies: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.upper("entity_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return companies.withColumn("word", F.explode(F.array_distinct(words)))


def word_evidence(training: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute ``evidence`` for each ``word``: an array of its smoothed log lift for each industry."""
    smoothed_count = F.count("*") + PRIOR_NAMES
    lifts = [
        (F.count_if(F.col("industry") == name) / prior + PRIOR_NAMES) / smoothed_count
        for name, prior in priors.items()
    ]
    return (
        _explode_words(training)
        .groupBy("word")
        .agg(F.array(*map(F.log, lifts)).alias("evidence"))
    )


def suggest_industries(companies: DataFrame) -> DataFrame:
    """Add ``split``, ``predicted_industry`` and ``confidence``, leaving ``industry`` unchanged.

    Uses naive Bayes over the full training vocabulary. The model is a table joined to the words of
    each distinct name, so it has no size limit. The input is scanned several times.
    """
    examples = with_split(companies, find_common_industries(companies))
    training = examples.filter("split = 'train'")
    class_counts = dict(sorted(training.groupBy("industry").count().collect()))
    if not class_counts:
        return examples.selectExpr(
            "*", "string(NULL) AS predicted_industry", "double(NULL) AS confidence"
        )
    priors = {
        name: count / sum(class_counts.values()) for name, count in class_counts.items()
    }
    model = materialize(word_evidence(training, priors), "word-evidence")

    known_words = lookup_join(
        _explode_words(companies.select("entity_name").distinct()),
        model,
        ["word"],
        "inner",
    )
    sums = F.array(*[F.sum(F.col("evidence")[index]) for index in range(len(priors))])
    joined = salted_join(
        examples,
        known_words.groupBy("entity_name").agg(sums.alias("_sums")),
        ["entity_name"],
    )
    scores = [
        F.zeroifnull(F.col("_sums")[index]) + math.log(prior)
        for index, prior in enumerate(priors.values())
    ]
    # Round away floating-point differences caused by summation order.
    scored = joined.withColumn(
        "_scores", F.array(*[F.round(score, 9) for score in scores])
    )
    softmax_denominator = F.aggregate(
        "_scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("_best"))
    )
    best_index = F.array_position("_scores", F.col("_best")).cast("int")
    return scored.withColumn("_best", F.array_max("_scores")).select(
        *examples.columns,
        F.element_at(F.lit(list(priors)), best_index).alias("predicted_industry"),
        (1 / softmax_denominator).alias("confidence"),
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the size of the test split and its prediction accuracy."""
    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.expr("int(predicted_industry = industry)")).alias("accuracy"),
    )
