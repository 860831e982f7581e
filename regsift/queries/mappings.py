"""Queries that apply and maintain the mapping tables managed by data stewards."""

from pyspark.sql import DataFrame, SparkSession

from regsift.operators.mappings import (
    find_mapping_conflicts,
    map_names,
    map_values,
    get_valid_name_mappings,
    find_nearest_mappings,
    resolve_chains,
    find_unmapped_values,
    get_valid_value_mappings,
)
from regsift.queries.inputs import read_legacy_entities
from regsift.sources.tables import read_table


def _read_value_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_value_mappings(read_table(spark, folder, "value_mappings"))


def _read_name_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_name_mappings(read_table(spark, folder, "name_mappings"))


def apply_value_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize entity type, codes, status and industry using the mapping table instead of built-in lists."""
    mapped_df = map_values(
        read_legacy_entities(spark, folder), _read_value_mappings(spark, folder)
    )
    return mapped_df.select(
        "entity_id", "entity_type", "country_code", "state_code", "status", "industry"
    )


def apply_name_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Replace former company names with their new names. The mapping table may be as large as the input."""
    mapped_df = map_names(
        read_legacy_entities(spark, folder), _read_name_mappings(spark, folder)
    )
    return mapped_df.select("entity_id", "source_name", "entity_name", "mapped")


def resolve_name_mapping_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten rename chains so that a single lookup returns the final name, and flag cycles."""
    return resolve_chains(_read_name_mappings(spark, folder))


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value and name mapping keys that have multiple targets, for data stewards to resolve."""
    return find_mapping_conflicts(
        _read_value_mappings(spark, folder).union(_read_name_mappings(spark, folder))
    )


def unmapped_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return values missing from the mapping table, with the record count for each."""
    return find_unmapped_values(
        read_legacy_entities(spark, folder), _read_value_mappings(spark, folder)
    )


def suggest_value_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a mapping for each unmapped value based on the most similar existing key."""
    return find_nearest_mappings(
        unmapped_values(spark, folder), _read_value_mappings(spark, folder)
    )
