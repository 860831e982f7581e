import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regsift.llm.pivot_search import PivotTable, quantize_vector, top_inner_products
from tests.support import collect_column, make_df

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize(
    ("dimensions", "reach"), [(2, 3), (64, 40), (3, 10**5), (3, 10**9)]
)
def test_matches_brute_force_across_blocks_with_ties_and_large_values(
    spark, dimensions, reach
):
    rng = random.Random(reach)
    rows = [
        (vec_id, [rng.randint(-reach, reach) for _ in range(dimensions)])
        for vec_id in range(-5, 900)
    ]
    result = top_inner_products(
        make_df(spark, rows[::2], SCHEMA),
        make_df(spark, rows, SCHEMA),
        k=7,
        block_rows=400,
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_top_k(rows[::2], rows, 7)
    )


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-60, 60, (40, 32))[rng.integers(0, 40, 8000)]
        + rng.integers(-3, 4, (8000, 32))
    ) * 1.0
    ids, scores, n_scored = PivotTable(np.arange(8000), vectors, pivots=32).search(
        0, vectors[0], 10
    )
    assert (
        list(scores)
        == sorted(vectors[1:] @ vectors[0], reverse=True)[:10]
        == list(vectors[ids] @ vectors[0])
    )
    assert n_scored < 800


def test_handles_nulls_duplicates_empty_inputs_and_overflow(spark):
    rows = [
        (1, [2, 1]),
        (1, [9, 9]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7, 7]),
    ]
    vectors = make_df(spark, rows, SCHEMA).withColumns(
        {"score": F.lit("x"), "query_block": F.lit(0.5)}
    )
    result = top_inner_products(vectors.filter("vec_id IN (1, 4)"), vectors)
    assert sorted(map(tuple, result.collect())) == [(1, 1, 2, 6), (1, 2, 3, 0)]
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()
    large_vectors = make_df(spark, [(1, [2**62]), (2, [2**62])], SCHEMA)
    assert (
        collect_column(top_inner_products(large_vectors, large_vectors), "score")
        == [2**63 - 1] * 2
    )
    assert top_inner_products(
        large_vectors.filter("vec_id = 1"), large_vectors.filter("vec_id = 1")
    ).isEmpty()


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None],),
        (None,),
        ([],),
    ]
    vectors = make_df(spark, rows, "embedding array<float>").select(
        quantize_vector(F.col("embedding"), 64).alias("vector")
    )
    assert collect_column(vectors, "vector") == [
        [32, -1, 0],
        None,
        None,
        None,
        None,
        [],
    ]
