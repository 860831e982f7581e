"""Shared inputs for the built-in jobs, configured by the session's rules."""

from pyspark.sql import DataFrame, SparkSession

from regsift.operators.cleansing import cleanse
from regsift.operators.validation import validate
from regsift.plans.stages import Stages
from regsift.settings import get_session_rules
from regsift.sources.tables import read_table, with_row_id


def read_legacy_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Read the legacy system's raw records."""
    return read_table(spark, folder, "legacy_entities")


def cleaned(
    spark: SparkSession, folder: str, table_name: str = "legacy_entities"
) -> DataFrame:
    """Read and cleanse the legacy export, or another table with the source columns."""
    return cleanse(
        read_table(spark, folder, table_name), get_session_rules(spark).cleansing
    )


def read_cleaned_with_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Read and cleanse the legacy records, adding a ``row_id`` to distinguish identical rows."""
    return cleanse(
        with_row_id(read_legacy_entities(spark, folder)),
        get_session_rules(spark).cleansing,
    )


def with_validation_flags(df: DataFrame) -> DataFrame:
    """Add validation flags to cleaned records."""
    return validate(df, get_session_rules(df.sparkSession).validation)


def build_stages(spark: SparkSession, folder: str) -> Stages:
    """Build the migration stages for the legacy export."""
    return Stages(read_legacy_entities(spark, folder), get_session_rules(spark))
