"""Jobs that learn from the data and from reviewer labels. Each writes its artifacts to the output folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.matching.comparisons import compare_pairs, pair_records
from regsift.matching.learning import (
    MatchModel,
    fit_supervised,
    fit_unsupervised,
    evaluate_matches,
)
from regsift.matching.resolution import evaluate_resolution, resolve_companies
from regsift.matching.verdicts import merge_by_verdicts
from regsift.operators.imputation import compute_test_accuracy, suggest_industries
from regsift.queries.inputs import cleaned, read_cleaned_with_row_id, build_stages
from regsift.sinks.folder_table import overwrite_table
from regsift.sinks.reports import write_metrics
from regsift.sources.tables import read_table
from regsift.workspace import materialize, new_temp_path


def _build_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    pairs_df = pair_records(
        read_table(spark, folder, "reviewed_pairs"), cleaned(spark, folder)
    )
    return materialize(compare_pairs(pairs_df), "compared-pairs")


def _assign_split() -> Column:
    return (
        F.when(F.isnull("is_match"), "unreviewed")
        .when(F.col("pair_id") % 5 == 0, "test")
        .otherwise("train")
    )


def learn_duplicate_matcher(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a duplicate matcher on manually labeled pairs and score all pairs with the saved model.

    Every fifth pair is held out to report precision, recall and F1.
    """
    output = output or new_temp_path(spark, "matcher")
    pairs_df = _build_pair_features(spark, folder).withColumn("split", _assign_split())
    fit_supervised(pairs_df.filter("split = 'train'")).save(
        spark, f"{output}/model.json"
    )
    scored_df = MatchModel.load(spark, f"{output}/model.json").score(pairs_df)
    write_metrics(
        evaluate_matches(scored_df.filter("split = 'test'")), f"{output}/quality.json"
    )
    return scored_df.select("pair_id", "split", "match_probability", "predicted_match")


def resolve_entities_learned(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster records into companies with a matcher trained on reviewer labels, and flag each cluster's survivor.

    Every fifth pair is held out to evaluate the clusters against the labels.
    """
    output = output or new_temp_path(spark, "resolution")
    pairs_df = read_table(spark, folder, "reviewed_pairs")
    records_df = read_cleaned_with_row_id(spark, folder)
    train_df = compare_pairs(
        pair_records(pairs_df.filter(_assign_split() == "train"), records_df)
    )
    fit_supervised(train_df).save(spark, f"{output}/model.json")
    model = MatchModel.load(spark, f"{output}/model.json")
    resolved_df = overwrite_table(
        resolve_companies(records_df, model), f"{output}/records", "zstd"
    )
    overwrite_table(
        resolved_df.filter("is_survivor").drop("is_survivor"),
        f"{output}/survivors",
        "zstd",
    )
    write_metrics(
        evaluate_resolution(resolved_df, pairs_df.filter(_assign_split() == "test")),
        f"{output}/quality.json",
    )
    return resolved_df


def apply_reviewer_verdicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge companies that reviewers confirmed as duplicates, skipping merges with conflicting verdicts."""
    output = output or new_temp_path(spark, "verdicts")
    merge_result = merge_by_verdicts(
        cleaned(spark, folder), read_table(spark, folder, "reviewed_pairs")
    )
    overwrite_table(merge_result.survivors, f"{output}/survivors")
    overwrite_table(merge_result.disputes, f"{output}/disputed_verdicts")
    return overwrite_table(merge_result.companies, f"{output}/companies")


def learn_matches_without_labels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit an unsupervised matcher, save its per-column weights, and score the candidate pairs."""
    output = output or new_temp_path(spark, "matcher")
    pairs_df = _build_pair_features(spark, folder).drop("is_match")
    model = fit_unsupervised(pairs_df)
    model.save(spark, f"{output}/model.json")
    return model.score(pairs_df).select(
        "pair_id", "match_probability", "predicted_match"
    )


def impute_missing_industry(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each company's industry from its name, writing predictions and accuracy separately from the records."""
    output = output or new_temp_path(spark, "industries")
    companies_df = build_stages(spark, folder).survivors.select(
        "registration_number", "entity_name", "industry"
    )
    companies_df = materialize(
        companies_df.filter(F.isnotnull("entity_name")), "companies"
    )
    suggestions_df = overwrite_table(
        suggest_industries(companies_df), f"{output}/suggestions"
    )
    write_metrics(compute_test_accuracy(suggestions_df), f"{output}/accuracy.json")
    return suggestions_df
