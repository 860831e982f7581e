"""Jobs that deduplicate the cleaned legacy export on exact keys and report on the results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from regsift.functions.entity import completeness, name_length
from regsift.functions.numbers import count_true
from regsift.functions.text import is_filled
from regsift.operators.cleansing import raw
from regsift.operators.dedup import compare_survivorship_rules, deduplicate
from regsift.operators.duplicates import (
    build_audit_trail,
    find_suspect_merges,
    find_field_conflicts,
    build_golden_records,
    rank_in_groups,
    summarize_removals,
)
from regsift.operators.grouping import sort_skew_safe
from regsift.queries.inputs import cleaned, read_cleaned_with_row_id, build_stages
from regsift.rules import DedupRules
from regsift.schema import BUSINESS_COLUMNS
from regsift.sinks.folder_table import overwrite_table
from regsift.sinks.reports import append_run_rows
from regsift.workspace import new_temp_path


def dedup_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the most complete record per registration number, or per name when the number is missing."""
    return deduplicate(cleaned(spark, folder)).drop("group_rows")


def dedup_exact_match(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate conservatively, merging records only when both registration number and name match."""
    return deduplicate(cleaned(spark, folder), DedupRules("exact_match"))


def dedup_by_surviving_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select survivors by source ID, as in earlier loads, and write them globally sorted by ID."""
    output = output or new_temp_path(spark, "dedup")
    survivors_df = deduplicate(
        cleaned(spark, folder), DedupRules("surviving_ids")
    ).drop("group_rows")
    return overwrite_table(
        sort_skew_safe(survivors_df, "entity_id"), f"{output}/survivors"
    )


def dedup_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the most recently updated record per registration number and name, regardless of completeness."""
    return deduplicate(
        cleaned(spark, folder), DedupRules("number_and_name", keep="latest")
    ).drop("group_rows")


def dedup_keep_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the records kept by the 'first' and 'last' survivorship rules, which order by source ID."""
    return compare_survivorship_rules(cleaned(spark, folder), ["first", "last"])


def completeness_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each record's ten business columns are populated, before and after cleansing."""
    return build_stages(spark, folder).cleaned_with_raw.select(
        raw("entity_id").alias("entity_id"),
        count_true(is_filled(raw(name)) for name in BUSINESS_COLUMNS).alias(
            "raw_score"
        ),
        completeness().alias("completeness_score"),
        name_length().alias("name_length"),
    )


def rank_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank records within their duplicate groups: by registration number and name, by number, and by name only."""
    return rank_in_groups(cleaned(spark, folder))


def dedup_audit_trail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append each removed duplicate to the audit trail with its survivor and the removal reason."""
    output = output or new_temp_path(spark, "audit")
    removed_df = build_audit_trail(read_cleaned_with_row_id(spark, folder))
    return append_run_rows(
        removed_df, f"{output}/removed_duplicates", datetime.now(UTC)
    )


def dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of removed duplicates by match type and the deduplication rate."""
    return summarize_removals(cleaned(spark, folder))


def merge_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per company by filling the survivor's missing values from its duplicates."""
    return build_golden_records(cleaned(spark, folder))


def duplicate_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting fields among a company's records and compare the retained and most frequent values."""
    return find_field_conflicts(cleaned(spark, folder))


def flag_doubtful_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Flag names merged on registration number despite low similarity to the survivor's name."""
    return find_suspect_merges(cleaned(spark, folder))
