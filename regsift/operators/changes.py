"""Auditing of the value-level changes made by cleansing.

The input is ``cleanse(with_raw_copies(records))``, which holds raw and cleaned values in the same row,
so no join is needed and records with duplicate ids cannot be mismatched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.text import blank_to_null
from regsift.operators.cleansing import raw
from regsift.operators.grouping import explode_rows
from regsift.operators.profiling import aggregate_per_column
from regsift.schema import SOURCE_COLUMNS

CHANGE_KINDS = ("nulled", "filled", "trimmed", "rewritten", "unchanged")


def change_kind(old: Column, new: Column) -> Column:
    """Classify the change from ``old`` to ``new`` as one of ``CHANGE_KINDS``."""
    return (
        F.when(old.eqNullSafe(new), "unchanged")
        .when(new.isNull(), "nulled")
        .when(blank_to_null(old).isNull(), "filled")
        .when(F.trim(old) == F.trim(new), "trimmed")
        .otherwise("rewritten")
    )


def change_log(cleaned: DataFrame) -> DataFrame:
    """Return one row per changed value, with the old value, new value and kind of change."""
    cells = [
        {
            "column_name": F.lit(name),
            "old_value": raw(name),
            "new_value": F.col(name).cast("string"),
        }
        for name in SOURCE_COLUMNS
    ]
    return (
        cleaned.select("entity_id", explode_rows(*cells))
        .filter("NOT old_value <=> new_value")
        .withColumn("change_kind", change_kind(F.col("old_value"), F.col("new_value")))
    )


def count_changes(cleaned: DataFrame) -> DataFrame:
    """Return one row per source column, with a count for each kind of change."""
    kinds = cleaned.select(
        *[
            change_kind(raw(name), F.col(name).cast("string")).alias(name)
            for name in SOURCE_COLUMNS
        ]
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            f"{kind}_count": F.expr(f"count_if({name} = '{kind}')")
            for kind in CHANGE_KINDS
        }

    return aggregate_per_column(kinds, SOURCE_COLUMNS, build_aggregates)
