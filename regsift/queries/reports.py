"""Data quality reports for the legacy export migration and the update feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from regsift.operators.duplicates import dispositions
from regsift.operators.feed import compute_fill_rate_drift
from regsift.operators.reporting import (
    compute_before_after_counts,
    summarize_by_country_and_type,
    build_quality_report,
    summary,
)
from regsift.queries.inputs import (
    cleaned,
    read_cleaned_with_row_id,
    with_validation_flags,
    build_stages,
)
from regsift.settings import get_session_rules
from regsift.sinks.reports import write_report
from regsift.workspace import new_temp_path


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, loaded, rejected and duplicate record counts, and the success rate."""
    return summary(build_stages(spark, folder).counters)


def compare_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the counts of records and populated values before and after the migration."""
    return compute_before_after_counts(build_stages(spark, folder).counters)


def quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the full report as a table and as text: totals, fixes, rejection reasons and before/after counts."""
    stages = build_stages(spark, folder)
    report = build_quality_report(stages.counters, stages.rules.validation)
    return write_report(
        report, output or new_temp_path(spark, "reports"), datetime.now(UTC)
    )


def record_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source record's disposition, flagging companies dropped because their best record was rejected."""
    return dispositions(
        with_validation_flags(read_cleaned_with_row_id(spark, folder)),
        get_session_rules(spark).dedup,
    )


def quality_by_country_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dispositions and completeness by country and entity type, with subtotals."""
    stages = build_stages(spark, folder)
    return summarize_by_country_and_type(stages.cleaned, stages.validated)


def daily_fill_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source system's daily fill rates with the previous seven days to detect broken feeds."""
    return compute_fill_rate_drift(cleaned(spark, folder, "entity_updates"))
