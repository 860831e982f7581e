"""Sort key expressions for ranking rows. The row with the smallest key ranks first.

A sort key can be passed to ``min``, which Spark partially aggregates before the shuffle. This avoids
skew: a group holding a third of all rows shuffles one row per task instead of all its rows to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = "0123456789ABCDEF"


def asc_nulls_last_criteria(value: Column) -> list[Column]:
    """Return sort criteria for ascending order with nulls last."""
    return [value.isNull(), value]


def desc_nulls_last_criteria(number: Column) -> list[Column]:
    """Return sort criteria for descending numeric order with nulls last."""
    return [number.isNull(), F.bitwise_not(number)]


def text_desc_nulls_last_criteria(text: Column) -> list[Column]:
    """Return sort criteria for descending code point order with nulls last.

    Each byte is complemented, and a terminator that sorts after all hex digits puts 'ab' before 'a'.
    """
    inverted_hex = F.translate(F.hex(text), _HEX_DIGITS, _HEX_DIGITS[::-1])
    return [text.isNull(), F.concat(inverted_hex, F.lit("~"))]


def sort_key(criteria: Sequence[Column], columns: Sequence[str]) -> Column:
    """Build a struct that sorts rows by ``criteria`` and then by ``columns``, ascending with nulls last.

    The original columns are accessible as ``<key>.record.<column>``.
    """
    fields_sql = ", ".join(
        f"`{name}` IS NULL AS `no {name}`, `{name}`" for name in columns
    )
    criteria_cols = [
        criterion.alias(f"criterion_{index}")
        for index, criterion in enumerate(criteria)
    ]
    return F.struct(*criteria_cols, F.expr(f"struct({fields_sql})").alias("record"))
