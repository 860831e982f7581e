"""Fuzzy matching and record linkage for company records with typos or missing keys."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from regsift.matching.comparisons import pair_records, evaluate_threshold_grid
from regsift.matching.fuzzy import (
    find_best_matches,
    match_groups,
    match_pairs,
    find_similar_names,
)
from regsift.matching.linking import link_by_shared_keys, suggest_numbers
from regsift.operators.dedup import deduplicate
from regsift.queries.inputs import cleaned
from regsift.schema import LABEL_COLUMNS
from regsift.settings import get_session_rules
from regsift.sources.tables import read_table
from regsift.workspace import materialize


def fuzzy_match_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicate pairs, scored by the weighted similarity of name and registration number."""
    return match_pairs(
        cleaned(spark, folder), get_session_rules(spark).dedup.match
    ).selectExpr(
        "left.number AS left_number",
        "left.name AS left_name",
        "right.number AS right_number",
        "right.name AS right_name",
        "name_similarity",
        "number_similarity",
        "score",
    )


def fuzzy_match_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster name and number variants into companies using the connected components of their fuzzy matches."""
    return match_groups(
        cleaned(spark, folder), get_session_rules(spark).dedup.match
    ).selectExpr(
        "spelling.number AS registration_number",
        "spelling.name AS entity_name",
        "group.number AS group_number",
        "group.name AS group_name",
        "group_spellings",
        "group_rows",
    )


def dedup_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by fuzzy matching, keeping the most complete record in each group."""
    return deduplicate(
        cleaned(spark, folder),
        replace(get_session_rules(spark).dedup, strategy="fuzzy_match"),
    )


def similar_unregistered_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar names that exact deduplication misses among records without a registration number."""
    unregistered_df = cleaned(spark, folder).filter("registration_number IS NULL")
    return find_similar_names(
        unregistered_df, get_session_rules(spark).dedup.match.threshold
    )


def match_updates_to_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Match each update to the most similar company already in the register."""
    updates_df = read_table(spark, folder, "entity_updates").select(
        "update_id", "entity_name", "registration_number"
    )
    # Materialize to avoid repeating the deduplication shuffle in each of the three passes over the updates.
    updates_df = materialize(updates_df.distinct(), "updates", "zstd")
    register_df = read_table(spark, folder, "loaded_entities")
    matches_df = find_best_matches(
        updates_df, register_df, get_session_rules(spark).dedup.match
    )
    return matches_df.select("update_id", "loaded_id", "score")


def link_records_by_shared_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Link records by shared registration number or name, so duplicates without a number are also clustered."""
    return link_by_shared_keys(cleaned(spark, folder).select(*LABEL_COLUMNS))


def suggest_registration_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest missing registration numbers for names that occur with exactly one distinct number."""
    return suggest_numbers(cleaned(spark, folder))


def tune_match_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate fuzzy matching against manually labeled pairs over a grid of weights and thresholds."""
    pairs_df = read_table(spark, folder, "reviewed_pairs")
    return evaluate_threshold_grid(
        pair_records(
            pairs_df, cleaned(spark, folder), ["entity_name", "registration_number"]
        )
    )
