"""Ordered window operations on groups that may be too large for one task.

A window processes each group in a single task. Here, rows are instead sorted and range-partitioned
into equal-sized *slices*, so a large group spans many slices. Windows then run within each slice,
and one summary row per slice carries counts across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsift.operators.grouping import sort_skew_safe
from regsift.operators.skew import lookup_join
from regsift.workspace import materialize


def range_partition_and_sort(
    df: DataFrame, group_col: str, sort_key: Column, columns: Sequence[str]
) -> DataFrame:
    """Return ``group_col`` and ``columns`` with a ``slice`` and a ``position`` that both increase in sort order.

    The result is materialized because range boundaries are sampled and would shift on recomputation.
    """
    sorted_df = sort_skew_safe(
        df.select(group_col, *columns, sort_key.alias("_order")), group_col, "_order"
    )
    position_cols = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return materialize(
        sorted_df.select(group_col, *columns).withColumns(position_cols), "slices"
    )


def rank_within_groups(
    sliced_df: DataFrame, group_col: str, rankings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add 1-based row numbers per group. ``rankings`` maps each output column to its extra partition keys."""
    # One row per slice: only the last group in a slice can continue into the next.
    last_groups_df = F.broadcast(
        sliced_df.groupBy("slice")
        .agg(F.max(group_col).alias(group_col))
        .select(group_col)
    )
    boundary_groups_df = sliced_df.join(last_groups_df, group_col, "left_semi")

    ranked_df, ranks = sliced_df, {}
    for name, extra_keys in rankings.items():
        keys = [group_col, *extra_keys]
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            boundary_groups_df.groupBy(*keys, "slice")
            .count()
            .select(*keys, "slice", F.sum("count").over(preceding_window).alias(name))
            .filter(F.isnotnull(name))
        )
        ranked_df = lookup_join(ranked_df, offsets_df, [*keys, "slice"])
        slice_window = Window.partitionBy(group_col, "slice", *extra_keys).orderBy(
            "position"
        )
        ranks[name] = F.coalesce(name, F.lit(0)) + F.row_number().over(slice_window)
    return ranked_df.repartition(group_col, "slice").withColumns(ranks)


def collapse_consecutive_runs(
    sliced_df: DataFrame, group_col: str, value_col: str, time_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same non-null ``value_col`` in a group into one row.

    ``version`` numbers the runs from 1. ``valid_from`` is the time of a run's first row,
    ``valid_to`` is the start of the next run, and ``row_count`` is the run length.
    """
    slice_window = Window.partitionBy(group_col, "slice").orderBy("position")
    has_changed = ~F.lag(value_col).over(slice_window).eqNullSafe(F.col(value_col))
    partial_runs_df = (
        sliced_df.withColumn("changed", has_changed.cast("int"))
        .withColumn("run", F.sum("changed").over(slice_window))
        .groupBy(group_col, "slice", "run", value_col)
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("row_count"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(group_col, "slice").orderBy("run")
            ),
        )
    )

    group_window = Window.partitionBy(group_col).orderBy("slice")
    boundaries_df = (
        partial_runs_df.groupBy(group_col, "slice")
        .agg(
            F.max("run").alias("runs"),
            F.min_by(value_col, "run").alias("first_value"),
            F.max_by(value_col, "run").alias("last_value"),
            F.min("valid_from").alias("start"),
        )
        .withColumn(
            "continued",
            F.lag("last_value")
            .over(group_window)
            .eqNullSafe(F.col("first_value"))
            .cast("int"),
        )
        .select(
            group_col,
            "slice",
            (
                F.sum(F.col("runs") - F.col("continued")).over(group_window)
                - F.col("runs")
            ).alias("offset"),
            F.lead("start").over(group_window).alias("next_start"),
        )
    )
    return (
        partial_runs_df.join(boundaries_df, [group_col, "slice"])
        .groupBy(
            group_col, (F.col("offset") + F.col("run")).alias("version"), value_col
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_start"), "slice").alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
    )
