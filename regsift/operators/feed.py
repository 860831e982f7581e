"""Batch views of the update feed. Rows with the same ``update_id`` are duplicates and are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsift.functions.dates import to_utc_date
from regsift.functions.entity import company_key, key_kind, key_value
from regsift.operators.grouping import explode_rows
from regsift.operators.slices import collapse_consecutive_runs, range_partition_and_sort
from regsift.operators.validation import build_failure_counters
from regsift.rules import ValidationRules
from regsift.schema import MONITORED_COLUMNS

MICROSECONDS_PER_HOUR = 3_600_000_000


def event_time() -> Column:
    """Return the event time of an update: the source's ``changed_at``, falling back to ``received_at``."""
    return F.coalesce("changed_at", "received_at")


def build_status_history(validated: DataFrame) -> DataFrame:
    """Build each company's status history (SCD Type 2) from valid updates with a non-null status."""
    events = (
        validated.filter("is_valid AND status IS NOT NULL")
        .select(
            "update_id",
            company_key().alias("company"),
            event_time().alias("time"),
            "status",
        )
        .distinct()
    )
    partitioned = range_partition_and_sort(
        events, "company", F.struct("time", "update_id"), ["time", "status"]
    )
    return collapse_consecutive_runs(partitioned, "company", "status", "time").select(
        key_kind().alias("key_kind"),
        key_value().alias("key_value"),
        "version",
        "status",
        "valid_from",
        "valid_to",
        F.col("row_count").alias("update_count"),
    )


def compute_fill_rate_drift(cleaned: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the fill rate and its trailing baseline per source system, received day and column."""
    non_null_flags = [F.isnotnull(name).alias(name) for name in MONITORED_COLUMNS]
    daily_counts = (
        cleaned.select(
            "update_id",
            "source_system",
            to_utc_date("received_at").alias("received_day"),
            *non_null_flags,
        )
        .distinct()
        .groupBy("source_system", "received_day")
        .agg(
            F.count("*").alias("update_count"),
            *[F.count_if(name).alias(name) for name in MONITORED_COLUMNS],
        )
    )
    # Window partitions stay small: one row per day for each source system.
    window = (
        Window.partitionBy("source_system")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(-baseline_days, -1)
    )
    baselines = {
        f"earlier_{name}": F.sum(name).over(window)
        for name in ("update_count", *MONITORED_COLUMNS)
    }
    rates = [
        {
            "column_name": F.lit(name),
            "update_count": F.col("update_count"),
            "fill_rate": F.col(name) / F.col("update_count"),
            "baseline_rate": F.col(f"earlier_{name}") / F.col("earlier_update_count"),
        }
        for name in MONITORED_COLUMNS
    ]
    return daily_counts.withColumns(baselines).select(
        "source_system", "received_day", explode_rows(*rates)
    )


def daily_quality(
    validated: DataFrame,
    rules: ValidationRules = ValidationRules(),
    late_hours: int = 24,
) -> DataFrame:
    """Count total, rejected and late updates, and each check's failures, per source system and event day.

    The input must be deduplicated by ``update_id``. Counts are additive across batches.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return validated.groupBy(
        "source_system", to_utc_date(event_time()).alias("change_day")
    ).agg(
        F.count("*").alias("update_count"),
        F.count_if(~F.col("is_valid")).alias("rejected_count"),
        *build_failure_counters(rules),
        F.count_if(delay_micros > late_hours * MICROSECONDS_PER_HOUR).alias(
            "late_count"
        ),
    )
