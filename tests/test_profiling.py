from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regsift.functions.numbers import percentage
from regsift.operators.profiling import find_frequent_values
from regsift.queries.profiling import approx_column_profile
from regsift.sources.tables import table_path
from tests.odd_tables import make_edge_case_tables
from tests.support import BLANK_RECORD, collect_column, make_df, write_tables


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_approximate_profile_is_within_error_bounds(spark, data_dir, tmp_path, source):
    input_dir = (
        write_tables(tmp_path, **make_edge_case_tables())
        if source == "odd"
        else str(data_dir / "sf0.01")
    )
    table = pq.read_table(table_path(input_dir, "legacy_entities"))
    profile = approx_column_profile(spark, input_dir).collect()
    assert [row.column_name for row in profile] == table.column_names
    for row in profile:
        values = [
            text.strip(" ")
            for text in table[row.column_name].to_pylist()
            if text and text.strip(" ")
        ]
        lengths = [len(value) for value in values]
        assert (row.value_count, row.max_length) == (len(values), max(lengths))
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        for quantile, estimate in ((0.5, row.median_length), (0.99, row.p99_length)):
            assert sum(length <= estimate for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)
            assert sum(length < estimate for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)


@pytest.mark.parametrize("rows", [[], [BLANK_RECORD]])
def test_empty_columns_have_zero_counts_and_null_lengths(spark, tmp_path, rows):
    profile_df = approx_column_profile(
        spark, write_tables(tmp_path, legacy_entities=rows)
    )
    assert profile_df.drop("column_name").collect() == [(0, 0, None, None, None)] * 13


def test_finds_frequent_values_when_cardinality_far_exceeds_counters(spark):
    key_expr = "CASE WHEN id % 60 = 1 THEN 'often' WHEN id % 120 = 2 THEN 'seldom' WHEN id % 3 > 0 THEN string(id) END"
    df = spark.range(0, 30_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    frequent_df = find_frequent_values(df, ["key"], support=0.01)
    assert frequent_df.collect() == [
        ("key", "often", Counter(collect_column(df, "key"))["often"])
    ]


def test_percentage_rounds_half_away_from_zero(spark):
    cases = {
        (201, 20_000): 1.01,
        (-201, 20_000): -1.01,
        (1, 3): 33.33,
        (5, 0): 0.0,
        (10**12, 3 * 10**12): 33.33,
    }
    rates = collect_column(
        make_df(spark, cases, "part bigint, whole bigint"),
        percentage(F.col("part"), F.col("whole"), 2),
    )
    assert rates == list(cases.values())
