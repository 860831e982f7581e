"""Sample quarantined records for review and apply corrections from data stewards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsift.functions.numbers import count_true
from regsift.operators.cleansing import cleanse
from regsift.operators.skew import salted_join
from regsift.rules import CleansingRules
from regsift.schema import BUSINESS_COLUMNS


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per stratum and add the stratum's row count as ``stratum_rows``.

    Each row gets a pseudo-random priority derived from the seed and its values. The smallest priorities
    are selected, so the sample does not depend on input order. Identical rows are collapsed, and only
    the ``size`` smallest priorities of their n copies are generated, as exponential order statistics
    whose spacings have rates n, n - 1, and so on. The ``strata`` columns must not be null.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Hash the row as JSON to distinguish rows that differ only in which column is null.
    row_counts = row_counts.withColumn(
        "_row_hash", F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)))
    )

    def sample_spacing(index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_row_hash", index), 11) + 1) / 2**53
        return -F.log(uniform) / (F.col("_copies") - index + 1)

    priority = F.aggregate(
        F.sequence(F.lit(1), "_nth"),
        F.lit(0.0),
        lambda acc, index: acc + sample_spacing(index),
    )
    sampled = (
        row_counts.withColumn(
            "_nth", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(size))))
        )
        # Spark applies this limit per partition before the shuffle, so a full stratum is never sent to one task.
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*strata).orderBy(priority, *df.columns)
            ),
        ).filter(F.col("_place") <= size)
    )
    stratum_sizes = row_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    return sampled.join(stratum_sizes, list(strata)).select(*df.columns, "stratum_rows")


def get_latest_fixes(
    fixes: DataFrame, rules: CleansingRules = CleansingRules()
) -> DataFrame:
    """Return one row per ``entity_id`` with the structs ``fixed`` (per-field flags) and ``fix`` (cleansed values).

    Keeps the latest fix for each field, breaking ties by the highest ``fix_id``.
    """
    versioned_fix = F.struct("fixed_at", "fix_id", "new_value")
    latest_fixes = fixes.groupBy(F.trim("entity_id").alias("entity_id")).agg(
        *[
            F.max(F.when(F.col("field_name") == name, versioned_fix)).alias(name)
            for name in BUSINESS_COLUMNS
        ]
    )
    raw_records = latest_fixes.select(
        "entity_id",
        *[F.col(f"{name}.new_value").alias(name) for name in BUSINESS_COLUMNS],
        *[F.lit(None).cast("string").alias(name) for name in ("country", "state")],
        F.struct(*[F.isnotnull(name).alias(name) for name in BUSINESS_COLUMNS]).alias(
            "fixed"
        ),
    )
    return cleanse(raw_records, rules).select(
        "entity_id", "fixed", F.struct(*BUSINESS_COLUMNS).alias("fix")
    )


def apply_fixes(
    quarantined: DataFrame, fixes: DataFrame, rules: CleansingRules = CleansingRules()
) -> DataFrame:
    """Apply the latest fixes to quarantined records and add the number of corrected fields as ``fixes_applied``."""
    is_fixed = {
        name: F.col(f"fixed.{name}").eqNullSafe(True) for name in BUSINESS_COLUMNS
    }
    return salted_join(
        quarantined, get_latest_fixes(fixes, rules), ["entity_id"]
    ).select(
        "entity_id",
        *[
            F.when(fixed, F.col(f"fix.{name}")).otherwise(F.col(name)).alias(name)
            for name, fixed in is_fixed.items()
        ],
        count_true(is_fixed.values()).alias("fixes_applied"),
    )
