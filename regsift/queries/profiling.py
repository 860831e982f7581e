"""Queries that profile the data before migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.operators.profiling import (
    compute_approx_profile,
    profile_date_formats,
    profile_completeness,
    find_frequent_values,
    check_integrity,
    count_length_overflows,
    find_state_country_mismatches,
    find_duplicate_keys,
)
from regsift.queries.inputs import cleaned, read_legacy_entities, build_stages
from regsift.settings import get_session_rules
from regsift.sources.tables import read_table


def profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null or empty, space-only and populated values in each raw column."""
    return profile_completeness(read_legacy_entities(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cardinality and typical value lengths per column, for sizing target columns and lookup tables."""
    return compute_approx_profile(read_legacy_entities(spark, folder))


def frequent_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find registration numbers, names and emails in at least 0.1% of records, to detect placeholders and hot keys."""
    frequent_df = find_frequent_values(
        cleaned(spark, folder), ["registration_number", "entity_name", "contact_email"]
    )
    return frequent_df.withColumnRenamed("row_count", "estimated_rows")


def duplicate_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate source IDs, distinguishing exact duplicates from different records that share an ID."""
    return find_duplicate_keys(read_legacy_entities(spark, folder), "entity_id")


def date_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count dates by format, including missing, unparseable and ambiguous values."""
    return profile_date_formats(
        read_legacy_entities(spark, folder), get_session_rules(spark).cleansing
    )


def field_length_overflows(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned values that exceed each register column's length limit, and report the maximum length."""
    return count_length_overflows(
        cleaned(spark, folder), get_session_rules(spark).validation.max_lengths
    )


def target_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check ID uniqueness, required fields and length limits in the incoming records and the register."""
    stages = build_stages(spark, folder)
    datasets = {
        "incoming": stages.survivors,
        "loaded": read_table(spark, folder, "loaded_entities"),
    }
    incoming_checks_df, loaded_checks_df = (
        check_integrity(df, stages.rules.validation).select(
            F.lit(name).alias("data_set"), "*"
        )
        for name, df in datasets.items()
    )
    return incoming_checks_df.union(loaded_checks_df)


def state_country_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find states paired with a country other than their most frequent one, which suggests one code is wrong."""
    return find_state_country_mismatches(cleaned(spark, folder))
