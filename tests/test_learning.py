import json

import pytest

from regsift.matching.learning import evaluate_matches
from regsift.operators.imputation import compute_test_accuracy, suggest_industries
from regsift.queries.learning import (
    impute_missing_industry,
    learn_duplicate_matcher,
    learn_matches_without_labels,
)
from regsift.schema import BUSINESS_COLUMNS
from regsift.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, collect_column, record, write_tables

MATCHER_TRAINERS = [learn_duplicate_matcher, learn_matches_without_labels]


def f1(spark, input_dir, scored_df):
    return (
        evaluate_matches(
            scored_df.join(read_table(spark, input_dir, "reviewed_pairs"), "pair_id")
        )
        .first()
        .f1
    )


def test_supervised_matcher_meets_f1_threshold_on_held_out_pairs(
    spark, data_dir, tmp_path
):
    input_dir = str(data_dir / "sf0.01")
    score = f1(
        spark,
        input_dir,
        learn_duplicate_matcher(spark, input_dir, str(tmp_path)).filter(
            "split = 'test'"
        ),
    )
    assert score >= 0.9
    assert json.loads((tmp_path / "quality.json").read_text())["f1"] == pytest.approx(
        score
    )


def test_unsupervised_matcher_converges_and_meets_f1_threshold(
    spark, data_dir, tmp_path
):
    input_dir = str(data_dir / "sf0.01")
    assert (
        f1(
            spark,
            input_dir,
            learn_matches_without_labels(spark, input_dir, str(tmp_path)),
        )
        >= 0.88
    )
    model = json.loads((tmp_path / "model.json").read_text())
    weights = model["weights"]
    assert model["converged"] and model["steps"] > 1
    assert tuple(weights) == BUSINESS_COLUMNS
    assert (
        weights["registration_number"]["equal"]
        > 0
        > weights["registration_number"]["different"]
    )


def test_unsupervised_matcher_ignores_labels(spark, tmp_path):
    tables = make_edge_case_tables()
    unlabeled = tables | {
        "reviewed_pairs": [(*pair[:3], None) for pair in tables["reviewed_pairs"]]
    }
    input_dirs = write_tables(tmp_path / "judged", **tables), write_tables(
        tmp_path / "unjudged", **unlabeled
    )
    with_labels, without_labels = (
        to_multiset(learn_matches_without_labels(spark, path)) for path in input_dirs
    )
    assert with_labels == without_labels


@pytest.mark.parametrize("matcher", MATCHER_TRAINERS)
def test_match_probability_is_symmetric_for_edge_case_pairs(spark, tmp_path, matcher):
    tables = make_edge_case_tables()
    pairs = tables["reviewed_pairs"]
    swapped = [(pair_id + 1000, right, left, None) for pair_id, left, right, _ in pairs]
    scored_df = matcher(
        spark, write_tables(tmp_path, **tables | {"reviewed_pairs": pairs + swapped})
    )
    probabilities = dict(scored_df.select("pair_id", "match_probability").collect())

    known_ids = {
        row["entity_id"].strip(" ")
        for row in tables["legacy_entities"]
        if row["entity_id"]
    } - {""}
    assert set(probabilities) == {
        pair_id
        for pair_id, left, right, _ in pairs + swapped
        if {left, right} <= known_ids
    }
    assert all(
        0 <= value <= 1 and value == probabilities[pair_id % 1000]
        for pair_id, value in probabilities.items()
    )


@pytest.mark.parametrize(
    ("verdict", "probability"), [(True, 1.0), (False, 0.0), (None, 0.0)]
)
def test_matcher_predicts_base_rate_with_fewer_than_two_classes(
    spark, tmp_path, verdict, probability
):
    pairs = [(1, "1", "1", verdict), (5, "1", "1", not verdict)]
    input_dir = write_tables(tmp_path, legacy_entities=[record()], reviewed_pairs=pairs)
    assert (
        collect_column(learn_duplicate_matcher(spark, input_dir), "match_probability")
        == [probability] * 2
    )


@pytest.mark.parametrize("job", [*MATCHER_TRAINERS, impute_missing_industry])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


def test_industry_imputation_meets_accuracy_threshold_on_held_out_companies(
    spark, data_dir, tmp_path
):
    predictions = impute_missing_industry(
        spark, str(data_dir / "sf0.01"), str(tmp_path)
    ).collect()
    correct = [
        row.predicted_industry == row.industry
        for row in predictions
        if row.split == "test"
    ]
    assert json.loads((tmp_path / "accuracy.json").read_text())[
        "accuracy"
    ] == pytest.approx(sum(correct) / len(correct))
    assert sum(correct) / len(correct) >= 0.65
    assert all(
        row.predicted_industry and 0 <= row.confidence <= 1 for row in predictions
    )


def test_imputation_is_case_insensitive_and_does_not_leak_labels(spark, tmp_path):
    companies = [
        ("Ash Farm", "Farming"),
        ("Elm Bank", "Banking"),
        ("Birch Farm", "Banking"),
    ]
    companies += [("OAK FARM", None), ("oak farm", None), ("???", None)]
    rows = [
        record(registration_number=None, entity_name=name, industry=industry)
        for name, industry in companies
    ]
    result_df = impute_missing_industry(
        spark, write_tables(tmp_path, legacy_entities=rows)
    )
    by_name = {
        row.entity_name: (row.split, row.predicted_industry, row.confidence)
        for row in result_df.collect()
    }
    assert by_name["OAK FARM"] == by_name["oak farm"]
    assert by_name["Birch Farm"][:2] == ("test", "Farming")
    assert by_name["???"][1] in ("Banking", "Farming")


def test_imputation_predicts_null_without_training_rows(spark, tmp_path):
    result_df = impute_missing_industry(
        spark, write_tables(tmp_path, legacy_entities=[record(industry=None)])
    )
    assert result_df.select("split", "predicted_industry", "confidence").collect() == [
        ("missing", None, None)
    ]


def test_imputation_predicts_single_class_with_full_confidence(spark, tmp_path):
    result_df = impute_missing_industry(
        spark, write_tables(tmp_path, legacy_entities=[record()])
    )
    assert result_df.select("predicted_industry", "confidence").collect() == [
        ("Farming", 1.0)
    ]


def test_imputation_learns_from_rare_tokens(spark):
    # Each of 60,000 synthetic tokens appears in one training name and one test name, which is one character longer.
    companies_df = spark.range(120_000).selectExpr(
        "concat('W', 1000000 + id DIV 2, if(id % 2 = 0, '.', '..')) AS entity_name",
        "concat('Sector ', pmod(xxhash64(id DIV 2), 3)) AS industry",
    )
    assert compute_test_accuracy(suggest_industries(companies_df)).collect() == [
        (60_000, 1.0)
    ]
