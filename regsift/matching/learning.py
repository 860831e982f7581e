"""Supervised and unsupervised estimation of match weights for each agreement level.

Both methods represent a pair only by its pattern of agreement levels. Spark counts the patterns in
one pass. There are at most 262,440 of them, so the cost of fitting is independent of the number of pairs.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift import files
from regsift.functions.numbers import share
from regsift.matching.comparisons import AGREEMENT_LEVELS
from regsift.workspace import materialize

FEATURES = [
    (column, level) for column, levels in AGREEMENT_LEVELS.items() for level in levels
]

# Columns that distinguish sister companies and same-name companies, however similar they are otherwise.
IDENTIFYING_COLUMNS = ("registration_number", "incorporation_date")


@dataclass(frozen=True)
class MatchModel:
    """Log-odds model: the match odds are the ``prior`` odds times exp(weight) for each column's agreement level.

    Missing values have no level and contribute no weight. ``steps`` is the number of training iterations,
    and ``converged`` is false if training stopped at the iteration limit.
    """

    prior: float
    weights: dict[str, dict[str, float]]
    steps: int = 0
    converged: bool = True

    def score(self, comparisons: DataFrame) -> DataFrame:
        """Add ``match_probability`` and ``predicted_match`` to pairs with agreement levels."""
        total_weight = F.lit(0.0)
        for column, levels in self.weights.items():
            weights = [
                F.when(F.col(column) == level, weight)
                for level, weight in levels.items()
            ]
            total_weight += F.coalesce(*weights, F.lit(0.0))
        probability = self.prior / (
            self.prior + (1 - self.prior) * F.exp(-total_weight)
        )
        return comparisons.withColumn("match_probability", probability).withColumn(
            "predicted_match", F.col("match_probability") >= 0.5
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, which also serves as a readable report of its weights."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchModel":
        """Load a model written by ``save``."""
        return cls(**json.loads(files.read_text(spark, path)))


def _group_weights_by_column(
    feature_weights: np.ndarray,
) -> dict[str, dict[str, float]]:
    weights: dict[str, dict[str, float]] = {column: {} for column in AGREEMENT_LEVELS}
    for (column, level), weight in zip(FEATURES, feature_weights, strict=True):
        weights[column][level] = float(weight)
    return weights


def fit_supervised(comparisons: DataFrame, regularization: float = 0.003) -> MatchModel:
    """Fit a logistic regression to ``is_match``. If the labels contain only one class, always predict that class."""
    patterns = (
        comparisons.filter(F.isnotnull("is_match"))
        .groupBy("is_match", *AGREEMENT_LEVELS)
        .count()
    )
    patterns = materialize(patterns, "patterns")
    label_counts = dict(patterns.groupBy("is_match").sum("count").collect())
    if len(label_counts) < 2:
        return MatchModel(prior=float(True in label_counts), weights={})

    indicators = [
        F.col(column).eqNullSafe(level).cast("double") for column, level in FEATURES
    ]
    features = array_to_vector(F.array(*indicators))
    training = patterns.select(
        features.alias("features"),
        F.col("is_match").cast("double").alias("label"),
        "count",
    )
    estimator = LogisticRegression(weightCol="count", regParam=regularization, tol=1e-5)
    model = estimator.fit(training)
    prior = float(1 / (1 + np.exp(-model.intercept)))
    steps = model.summary.totalIterations
    return MatchModel(
        prior,
        _group_weights_by_column(model.coefficients.toArray()),
        steps,
        steps < estimator.getMaxIter(),
    )


def fit_unsupervised(
    comparisons: DataFrame, max_iter: int = 200, tolerance: float = 1e-6
) -> MatchModel:
    """Fit a Fellegi-Sunter model by expectation maximization, using only the agreement levels.

    Pairs fall into three latent classes: matches, similar non-matches and unrelated pairs. With only two, sister
    companies would be classified as matches, because they agree far more than unrelated ones do (Winkler, 1993).
    A level's weight is its log-likelihood ratio between matches and similar non-matches.
    """
    patterns = (
        comparisons.groupBy(*AGREEMENT_LEVELS)
        .count()
        .orderBy(*AGREEMENT_LEVELS)
        .collect()
    )
    if not patterns:
        return MatchModel(prior=0.0, weights={})
    indicators = np.array(
        [[row[column] == level for column, level in FEATURES] for row in patterns],
        dtype=float,
    )
    counts = np.array([row["count"] for row in patterns], dtype=float)
    same_column = np.array(
        [[a == b for a, _ in FEATURES] for b, _ in FEATURES], dtype=float
    )

    level_mass = _initial_level_mass()
    class_priors = np.full(3, 1 / 3)
    log_likelihood = -np.inf
    for step in range(1, max_iter + 1):
        log_probs = np.log(level_mass / (level_mass @ same_column))
        joint = np.exp(indicators @ log_probs.T) * class_priors
        prev_log_likelihood = log_likelihood
        log_likelihood = counts @ np.log(joint.sum(axis=1)) / counts.sum()
        if converged := bool(abs(log_likelihood - prev_log_likelihood) < tolerance):
            break
        expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        # Use the initial values as pseudocounts to avoid zero probabilities and keep each class's meaning stable.
        level_mass = expected_counts.T @ indicators + _initial_level_mass()
        class_priors = (expected_counts.sum(axis=0) + 1) / (counts.sum() + 3)
    prior = float(class_priors[0] / class_priors[:2].sum())
    return MatchModel(
        prior, _group_weights_by_column(log_probs[0] - log_probs[1]), step, converged
    )


def _initial_level_mass() -> np.ndarray:
    """Return initial pseudocounts for the three latent classes, each favouring one level per column."""

    def modal_levels(column: str) -> tuple[str, str, str]:
        return (
            "equal",
            "different" if column in IDENTIFYING_COLUMNS else "equal",
            "different",
        )

    return np.array(
        [
            [2.0 if level == mode else 0.25 for mode in modal_levels(column)]
            for column, level in FEATURES
        ]
    ).T


def evaluate_matches(predictions: DataFrame) -> DataFrame:
    """Return one row with the precision, recall and F1 of ``predicted_match`` against ``is_match``."""
    true_positives = F.count_if(F.col("predicted_match") & F.col("is_match"))
    predicted_positives = F.count_if("predicted_match")
    actual_positives = F.count_if("is_match")
    return predictions.filter(F.isnotnull("is_match")).agg(
        F.count("*").alias("pairs"),
        share(true_positives, predicted_positives).alias("precision"),
        share(true_positives, actual_positives).alias("recall"),
        share(2 * true_positives, predicted_positives + actual_positives).alias("f1"),
    )
