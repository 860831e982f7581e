"""Pre-load quality checks for deliveries. A delivery is all records from one source system on one UTC day."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERY_COLUMNS = ("source_system", "received_day")
DELIVERY_SCHEMA = "source_system string, received_day date"


def validate_percentage(max_rejected_percent: float) -> None:
    """Raise ``ValueError`` if the threshold is not between 0 and 100."""
    if not 0 <= max_rejected_percent <= 100:
        raise ValueError(
            f"max_rejected_percent must lie between 0 and 100, not {max_rejected_percent}"
        )


def exceeds_reject_threshold(max_rejected_percent: float) -> Column:
    """Check whether the rejection rate of deduplicated records exceeds the threshold, using exact arithmetic."""
    validate_percentage(max_rejected_percent)
    threshold = Fraction(str(max_rejected_percent)) / 100
    rejected, valid = (
        F.col(name).cast("decimal(19)")
        for name in ("rejected_records", "valid_records")
    )
    return rejected * threshold.denominator > (rejected + valid) * threshold.numerator


def evaluate_deliveries(survivors: DataFrame, max_rejected_percent: float) -> DataFrame:
    """Return record counts and a ``verdict`` (empty, held or published) for each expected delivery.

    Every source system, including null, is expected on every day that has any data. ``survivors``
    must be deduplicated and validated; each row represents ``group_rows`` records of its delivery.
    """
    counts = survivors.groupBy(*DELIVERY_COLUMNS).agg(
        F.sum("group_rows").alias("total_records"),
        F.sum(F.col("group_rows") - 1).alias("duplicate_records"),
        F.count_if(~F.col("is_valid")).alias("rejected_records"),
        F.count_if("is_valid").alias("valid_records"),
    )
    # The array is bounded by the number of distinct days, regardless of update volume.
    days = survivors.agg(F.collect_set("received_day")).scalar()
    source_systems = (
        survivors.select("source_system").distinct().withColumn("days", days)
    )
    expected = source_systems.select(
        "source_system", F.explode("days").alias("received_day")
    )
    verdict = (
        F.when(F.col("total_records") == 0, "empty")
        .when(exceeds_reject_threshold(max_rejected_percent), "held")
        .otherwise("published")
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name not in DELIVERY_COLUMNS
    ]
    deliveries = (
        counts.unionByName(expected, allowMissingColumns=True)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(*totals)
    )
    return deliveries.withColumn("verdict", verdict)
