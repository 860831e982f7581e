"""Jobs for validating records and handling rejected records."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from regsift.operators.duplicates import find_recoverable_companies
from regsift.operators.quarantine import stratified_sample
from regsift.operators.rule_sets import (
    find_rule_violations,
    compute_failure_rates,
    with_skip_reason,
)
from regsift.operators.validation import (
    count_rejection_reasons,
    rejection_reasons,
    validate,
    compute_validation_stats,
)
from regsift.queries.inputs import cleaned, with_validation_flags, build_stages
from regsift.schema import LABEL_COLUMNS
from regsift.settings import get_session_date_format, get_session_rules
from regsift.sinks.csv_copies import get_quarantine_copy, format_run_timestamp
from regsift.sources.tables import read_table
from regsift.workspace import new_temp_path


def flag_validation_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cleaned records with validation flags for required fields, type, status and lengths."""
    return validate(cleaned(spark, folder), get_session_rules(spark).validation)


def flag_cross_field_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Validate deduplicated records with both optional rules enabled: date order and no state without a country."""
    rules = replace(
        get_session_rules(spark).validation,
        check_date_logic=True,
        check_country_state=True,
    )
    return validate(build_stages(spark, folder).survivors, rules).select(
        *LABEL_COLUMNS,
        "valid_date_logic",
        "valid_country_state",
        "is_valid",
        rejection_reasons(rules),
    )


def validate_with_rule_sets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each record's violations per stored rule set. Invalid rules are skipped and written to ``output``."""
    output = output or new_temp_path(spark, "rule-sets")
    rules_df = read_table(spark, folder, "quality_rules")
    skipped_rules_df = with_skip_reason(rules_df).filter("skip_reason IS NOT NULL")
    skipped_rules_df.write.json(
        f"{output}/skipped_rules_{format_run_timestamp(datetime.now(UTC))}"
    )
    return find_rule_violations(
        cleaned(spark, folder), rules_df, keep=["entity_id", "entity_name"]
    )


def rule_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records each stored rule would reject, to assess a rule set before enabling it."""
    return compute_failure_rates(
        cleaned(spark, folder), read_table(spark, folder, "quality_rules")
    )


def rejection_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid records, invalid records and failures per rule after deduplication."""
    stages = build_stages(spark, folder)
    return compute_validation_stats(stages.validated, stages.rules.validation)


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank rejection reasons by the number of affected records."""
    stages = build_stages(spark, folder)
    return count_rejection_reasons(stages.validated, stages.rules.validation)


def quarantine_rejected_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write records rejected after deduplication, with reasons, to CSV for data stewards and read them back."""
    output = output or new_temp_path(spark, "quarantine")
    quarantine = get_quarantine_copy(
        spark, output, datetime.now(UTC), date_format=get_session_date_format(spark)
    )
    quarantine.write(build_stages(spark, folder).rejected)
    return quarantine.read()


def sample_quarantine_for_review(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of rejected records for manual review, stratified by combination of reasons."""
    rejected_df = build_stages(spark, folder).rejected.select(
        *LABEL_COLUMNS, "rejection_reasons"
    )
    return stratified_sample(rejected_df, ["rejection_reasons"], size, seed)


def rescue_lost_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best valid record for each company excluded only because its surviving record failed validation."""
    return find_recoverable_companies(
        with_validation_flags(cleaned(spark, folder)),
        get_session_rules(spark).validation,
    )
