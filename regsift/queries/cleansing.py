"""Jobs that run the full cleansing pipeline or individual cleansing steps on the legacy export."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.functions.text import blank_to_null
from regsift.operators.changes import count_changes, change_log
from regsift.operators.cleansing import (
    cleanse,
    standardize_codes_with_fallback,
    raw,
    parse_column_date,
    parse_dates_by_country,
    to_typed_target,
    trim_columns,
)
from regsift.queries.inputs import cleaned, read_legacy_entities, build_stages
from regsift.settings import get_session_rules
from regsift.sinks.reports import append_run_rows
from regsift.workspace import new_temp_path


def clean_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all cleansing steps: blanks, dates, country, state, status, industry and email."""
    return cleanse(
        read_legacy_entities(spark, folder), get_session_rules(spark).cleansing
    )


def blanks_and_tokens_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Trim values and convert blanks and the placeholder string NULL to null."""
    return trim_columns(read_legacy_entities(spark, folder), tokens=["NULL"])


def parse_entity_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both date columns month-first and return them with the raw strings."""
    return build_stages(spark, folder).cleaned_with_raw.select(
        raw("entity_id").alias("entity_id"),
        raw("incorporation_date").alias("incorporation_text"),
        raw("last_update").alias("last_update_text"),
        "incorporation_date",
        "last_update",
    )


def parse_dates_day_first(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incorporation dates day-first and flag records where month-first parsing differs."""
    day_first, month_first = (
        parse_column_date(
            F.trim("incorporation_text"),
            "incorporation_date",
            get_session_rules(spark).cleansing,
            date_order,
        )
        for date_order in ("day_first", "month_first")
    )
    return (
        read_legacy_entities(spark, folder)
        .selectExpr("entity_id", "incorporation_date AS incorporation_text")
        .withColumn("incorporation_date", day_first)
        .withColumn("differs", ~F.col("incorporation_date").eqNullSafe(month_first))
    )


def infer_date_order_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incorporation dates using the day/month order inferred from each country's unambiguous dates."""
    return parse_dates_by_country(
        read_legacy_entities(spark, folder), get_session_rules(spark).cleansing
    ).select(
        raw("entity_id").alias("entity_id"),
        "country_code",
        raw("incorporation_date").alias("incorporation_text"),
        "date_order",
        "incorporation_date",
    )


def _compare_standardized_codes(
    spark: SparkSession, folder: str, name: str, code: str
) -> DataFrame:
    return build_stages(spark, folder).cleaned_with_raw.select(
        raw("entity_id").alias("entity_id"),
        name,
        blank_to_null(raw(code)).alias("old_code"),
        code,
    )


def standardize_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive country codes from known country names and return them with the original codes."""
    return _compare_standardized_codes(spark, folder, "country", "country_code")


def standardize_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive state codes from known state names and return them with the original codes."""
    return _compare_standardized_codes(spark, folder, "state", "state_code")


def standardize_codes_first_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize country and state codes, falling back to the name only when the code is blank."""
    standardized_df = standardize_codes_with_fallback(
        read_legacy_entities(spark, folder), get_session_rules(spark).cleansing
    )
    return standardized_df.select("entity_id", "country_code", "state_code")


def standardize_status_and_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's standardized status and industry with the raw values."""
    return build_stages(spark, folder).cleaned_with_raw.select(
        raw("entity_id").alias("entity_id"),
        raw("status").alias("status_text"),
        "status",
        raw("industry").alias("industry_text"),
        "industry",
    )


def clean_contact_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's raw and cleaned email, classified as valid, invalid or missing."""
    outcome = (
        F.when(F.isnotnull("contact_email"), "valid")
        .when(blank_to_null(raw("contact_email")).isNull(), "missing")
        .otherwise("invalid")
    )
    return build_stages(spark, folder).cleaned_with_raw.select(
        raw("entity_id").alias("entity_id"),
        raw("contact_email").alias("email_text"),
        "contact_email",
        outcome.alias("outcome"),
    )


def cleansing_change_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the old and new values of every cleansing change to the audit log."""
    output = output or new_temp_path(spark, "audit")
    changes_df = change_log(build_stages(spark, folder).cleaned_with_raw)
    return append_run_rows(changes_df, f"{output}/change_log", datetime.now(UTC))


def cleansing_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values per column that cleansing nulled, filled, trimmed, rewrote or left unchanged."""
    return count_changes(build_stages(spark, folder).cleaned_with_raw)


def cast_to_target_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast cleaned records to a target schema with a numeric source ID."""
    return to_typed_target(cleaned(spark, folder))
