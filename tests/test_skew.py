"""Skew-handling operators match plain joins and windows while keeping partitions balanced."""

from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regsift.operators import skew
from regsift.operators.grouping import sort_skew_safe
from regsift.operators.slices import (
    rank_within_groups,
    collapse_consecutive_runs,
    range_partition_and_sort,
)
from tests.support import to_multiset, collect_column, max_partition_size

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_LANE", 500)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 != 0 THEN id % 5000 END AS key"
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(3_000).selectExpr("id % 2000 AS key", "id AS value")
    assert to_multiset(
        skew.salted_join(skewed, lookup_df, ["key"], how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, skewed
):
    df = skewed.select("key")
    lookup_df = spark.range(5_000).selectExpr("id AS key", "id AS value")
    assert max_partition_size(df.join(lookup_df, "key")) >= NUM_ROWS / 2
    assert (
        max_partition_size(skew.salted_join(df, lookup_df, ["key"], "inner"))
        < NUM_ROWS / 4
    )


def test_group_aggregates_match_plain_window_without_partition_skew(skewed):
    df = skewed.withColumn("key", F.expr("if(id % 6 = 1, NULL, key)"))
    aggregates = {
        "first": F.min("id"),
        "size": F.count("*"),
        "last_odd": F.max(F.expr("if(id % 2 = 1, id, NULL)")),
    }
    expected_df = df.withColumns(
        {name: agg.over(Window.partitionBy("key")) for name, agg in aggregates.items()}
    )
    actual_df = skew.with_group_aggregates(df, ["key"], **aggregates)
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert max_partition_size(actual_df.filter("size > 0")) < NUM_ROWS / 4


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(skewed, skewed, ["key"], "full")


def test_salted_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        skew.salted_join(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


def test_broadcasts_only_tables_within_row_and_size_limits(spark):
    assert skew.broadcast_if_small(spark.range(10)).count() == 10
    assert skew.broadcast_if_small(spark.range(skew.BROADCAST_ROWS + 1)) is None
    assert (
        skew.broadcast_if_small(
            spark.range(20).selectExpr("repeat('x', 1000000) || id AS text")
        )
        is None
    )


def test_skew_safe_sort_distributes_hot_key_and_preserves_order(skewed):
    sorted_df = sort_skew_safe(skewed.select("key").fillna(-1), "key")
    keys = collect_column(sorted_df, "key")
    assert keys == sorted(keys) and len(keys) == NUM_ROWS
    assert max_partition_size(sorted_df) < NUM_ROWS / 4


def test_ranks_continue_across_partitions(skewed):
    df = skewed.dropna().withColumn("kind", F.col("id") % 3)
    partitioned_df = range_partition_and_sort(df, "key", -F.col("id"), ["id", "kind"])
    assert partitioned_df.filter("key = 0").select("slice").distinct().count() > 2

    ranked_df = rank_within_groups(
        partitioned_df, "key", {"overall": [], "of_kind": ["kind"]}
    )
    ranks = [
        F.row_number().over(Window.partitionBy(keys).orderBy(F.desc("id")))
        for keys in (["key"], ["key", "kind"])
    ]
    assert to_multiset(ranked_df.select("id", "overall", "of_kind")) == to_multiset(
        df.select("id", *ranks)
    )


@pytest.mark.parametrize(
    "value",
    ["pmod(hash(id), 2)", "id DIV 20000"],
    ids=["short runs", "runs over many slices"],
)
def test_consecutive_runs_continue_across_partitions(skewed, value):
    df = skewed.dropna().selectExpr("key", "id", f"{value} AS value")
    expected = set()
    for key, group_rows in groupby(sorted(df.collect()), lambda row: row.key):
        runs = [list(run) for _, run in groupby(group_rows, lambda row: row.value)]
        ends = [run[0].id for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, ends), start=1):
            expected.add((key, version, run[0].value, run[0].id, end, len(run)))
    actual_df = collapse_consecutive_runs(
        range_partition_and_sort(df, "key", F.col("id"), ["id", "value"]),
        "key",
        "value",
        "id",
    )
    assert to_multiset(actual_df) == dict.fromkeys(expected, 1)
