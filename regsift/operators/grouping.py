"""Generic DataFrame helpers: top row per group, unpivoting, global sorting and row ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.ordering import sort_key
from regsift.workspace import materialize

# A single sort order, or several sort orders keyed by name.
Criteria = Sequence[Column] | Mapping[str, Sequence[Column]]


def select_best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    criteria: Criteria,
    columns: Sequence[str] | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return each group's keys, the ``columns`` of its top-ranked row, and its size as ``group_rows``.

    Columns in ``summed`` are summed over the group instead. Ties on the criteria are broken by the
    column values, so the result does not depend on input order or partitioning. Null is treated as
    a regular key value. Rows are partially aggregated before the shuffle.

    With several named sort orders, a single shuffle yields one row per group and order, labeled in ``best_by``.
    """
    value_columns = [
        name for name in columns or df.columns if name not in (*keys, *summed)
    ]

    def select_top_row(order: Sequence[Column]) -> Column:
        return F.min(sort_key(order, value_columns)).getField("record")

    if isinstance(criteria, Mapping):
        output_keys = [*keys, "best_by"]
        top_rows = explode_rows(
            *[
                {"best_by": F.lit(name), "_best": select_top_row(order)}
                for name, order in criteria.items()
            ]
        )
    else:
        output_keys, top_rows = keys, select_top_row(criteria).alias("_best")
    groups = df.groupBy(*keys).agg(
        top_rows,
        F.expr("count(*) AS group_rows"),
        *[F.expr(f"sum(`{name}`) AS `{name}`") for name in summed],
    )
    return groups.selectExpr(
        *[f"`{name}`" for name in output_keys],
        *[f"_best.`{name}`" for name in value_columns],
        *[f"`{name}`" for name in (*summed, "group_rows")],
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    combined = totals[0]
    for df in totals[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.selectExpr(
        *[f"max(`{name}`) AS `{name}`" for name in combined.columns]
    )


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Expand each input row into ``rows`` using ``stack``. All rows must have the same fields and types."""
    fields = list(rows[0])
    return F.stack(
        F.lit(len(rows)), *[row[name] for row in rows for name in fields]
    ).alias(*fields)


def sort_skew_safe(df: DataFrame, *columns: str) -> DataFrame:
    """Sort like ``orderBy``, but allow equal keys to span partitions so that hot keys do not cause skew."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*columns, "_origin")
        .sortWithinPartitions(*columns)
        .drop("_origin")
    )


def ensure_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` if it is missing, materializing the result to keep the ids stable."""
    if "row_id" in df.columns:
        return df
    return materialize(
        df.withColumn("row_id", F.monotonically_increasing_id()), "numbered"
    )
