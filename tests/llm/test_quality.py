import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regsift.llm import robust_covariance
from regsift.llm.corpus import sanitized_text
from regsift.llm.quality import evaluate_quality, keep_good_documents
from regsift.llm.text_statistics import text_statistics
from tests.llm.support import make_edge_case_rows, documents, random_text, words
from tests.support import collect_column, make_df


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (0, "".join(rng.choices("aab<  \n\r", k=length))) for length in range(200)
    ]
    for text, counts in (
        documents(spark, rows)
        .select("text", text_statistics(sanitized_text()))
        .collect()
    ):
        assert counts[:5] == reference_quality_counts(text)


def test_chi_square_quantiles_match_reference_values():
    assert robust_covariance.chi_square_quantile(0.975, 5) == pytest.approx(
        12.833, abs=1e-3
    )
    assert robust_covariance.chi_square_quantile(0.5, 2) == pytest.approx(
        1.386, abs=1e-3
    )


def test_robust_covariance_recovers_correlation_with_one_third_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(robust_covariance, "BROADCAST_ESTIMATES", 0)
    rng = np.random.default_rng(4)
    covariance = np.array([[1.0, 0.9, 0.0], [0.9, 1.0, 0.3], [0.0, 0.3, 4.0]])
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 9000)
    rows = [("clean", point) for point in inliers.tolist()] + [
        ("tiny", [0.0, 0.0, 0.0])
    ]
    rows += [
        ("copies", point)
        for point in inliers[:6000].tolist() + [[9.0, -6.0, 0.0]] * 3000
    ]
    rows += [
        ("spoilt", point)
        for point in inliers[:6000].tolist()
        + rng.normal([9, -6, 0], 1, (3000, 3)).tolist()
    ]
    points = make_df(spark, rows, "scope string, point array<double>")
    estimates = dict(robust_covariance.fit(points, [0.01] * 3, 10).collect())
    assert set(estimates) == {"clean", "copies", "spoilt"}
    estimated_cov = {}
    for scope, estimate in estimates.items():
        whitening = np.array(
            [row + [0.0] * (3 - len(row)) for row in estimate.whitening]
        )
        estimated_cov[scope] = np.linalg.inv(whitening.T @ whitening)
        assert estimate.centre == pytest.approx([5, -2, 0], abs=0.15)
    assert estimated_cov["clean"] == pytest.approx(covariance, rel=0.15, abs=0.15)
    assert estimated_cov["spoilt"] / estimated_cov["spoilt"][0, 0] == pytest.approx(
        covariance, rel=0.15, abs=0.15
    )


def test_quality_is_evaluated_per_language_and_source(spark):
    rng = random.Random(6)

    def make_table_text():
        return random_text(rng, 80).replace(" ", " | ")

    rows = [
        (doc_id, random_text(rng, rng.randint(50, 400)), "en", "news")
        for doc_id in range(120)
    ]
    rows += [(200 + i, make_table_text(), "en", None) for i in range(60)]
    rows += [
        (300, random_text(rng, 20_000), "en", "news"),
        (None, random_text(rng, 90), "en", "rare"),
    ]
    rows += [(301, random_text(rng, 90), None, None)]
    rejected = [(400, make_table_text(), "en", "news")] * 40 + [
        (401, random_text(rng, 90), "en", None),
        (402, make_table_text(), "en", "rare"),
    ]
    rejected += [
        (None, make_table_text(), "xx", "news"),
        (1, random_text(rng, 49), "en", "news"),
        (403, "a b " * 50, "en", "news"),
    ]
    docs = documents(spark, [*rows, *rejected, (404, None, None, None)])
    assert Counter(map(tuple, keep_good_documents(docs).collect())) == Counter(rows)


def test_small_corpus_falls_back_to_base_rules(spark):
    half_repeated = " ".join([f"w{i}" for i in range(30)] + ["a b c"] * 10)
    verdicts = evaluate_quality(
        documents(spark, [(1, half_repeated), (2, f"{half_repeated} a"), (3, "")])
    ).orderBy("doc_id")
    assert collect_column(verdicts, "kept") == [True, False, False]
    assert verdicts.filter(F.isnotnull("distance")).isEmpty()
