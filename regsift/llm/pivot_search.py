"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, LAESA, 1994).

For any pivot p, |d(q, p) - d(x, p)| is a lower bound on the distance d(q, x), and the maximum over
all pivots is the tightest. Since 2 q·x = |q|² + |x|² - d(q, x)², this gives an upper bound on the score.
Candidates are scored in descending order of that bound until none can reach the k-th best score.

Each pair of query and candidate blocks is searched in one task. Pivots are selected per candidate block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INITIAL_BATCH_SIZE = 64
BATCH_GROWTH = 4
MAX_TASKS = 100_000
# Distances are stored as float32, so bounds are relaxed by this relative tolerance to remain valid.
ROUNDING_TOLERANCE = 1e-6
INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class PivotTable:
    """Index of candidate-to-pivot distances, with pivots selected by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self.ids, self.vectors = ids, vectors
        points = vectors.astype(np.float64)
        self.squares = np.einsum("ij,ij->i", points, points)
        pivot_points = []
        distances = []
        min_distances = self.squares
        for _ in range(min(pivots, len(ids))):
            pivot_points.append(points[min_distances.argmax()])
            distances.append(np.linalg.norm(points - pivot_points[-1], axis=1))
            min_distances = (
                np.minimum(min_distances, distances[-1])
                if len(pivot_points) > 1
                else distances[0]
            )
        self.pivots = np.array(pivot_points)
        self.distances = np.array(distances, np.float32)
        self.diameter = float(self.distances.max())

    def score_limits(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score."""
        point = query.astype(np.float64)
        pivot_distances = np.linalg.norm(self.pivots - point, axis=1)
        diffs = self.distances - pivot_distances.astype(np.float32)[:, None]
        lower_bounds = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0)
            - ROUNDING_TOLERANCE * (self.diameter + pivot_distances.max()),
            0,
        )
        return (
            (self.squares + point @ point) * (1 + ROUNDING_TOLERANCE) - lower_bounds**2
        ) / 2

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, excluding the query itself, and the number of candidates scored."""
        upper_bounds = self.score_limits(query)
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]
        negated_bounds = -upper_bounds[order]
        cutoff = len(order)
        ids = self.ids[:0]
        scores = query[:0]
        num_scored = 0
        while num_scored < cutoff:
            batch = order[
                num_scored : min(
                    max(k, INITIAL_BATCH_SIZE, BATCH_GROWTH * num_scored), cutoff
                )
            ]
            num_scored += len(batch)
            batch_scores = self.vectors.take(batch, axis=0) @ query
            eligible = batch_scores >= scores[-1] if len(scores) == k else slice(None)
            ids = np.concatenate([ids, self.ids[batch[eligible]]])
            scores = np.concatenate([scores, batch_scores[eligible]])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
            cutoff = negated_bounds.searchsorted(-float(scores[-1]), "right")
        return ids, scores, num_scored


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices of equal width, using the fastest dtype that keeps inner products exact."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    values = [vectors.flatten().to_numpy() for vectors in list_arrays]
    width = max(int(sizes.max()) for sizes in lengths)
    max_abs_score = (
        width
        * max(np.abs(flat.astype(np.float64)).max(initial=0) for flat in values) ** 2
    )
    dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else object
    )
    matrices = [np.zeros((len(sizes), width), dtype) for sizes in lengths]
    for matrix, sizes, flat in zip(matrices, lengths, values):
        matrix[np.arange(width) < sizes[:, None]] = flat.astype(dtype)
    return matrices


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        query_vectors, candidate_vectors = _to_matrices(queries, candidates)
        pivot_table = PivotTable(
            candidates["vec_id"].to_numpy(), candidate_vectors, pivots
        )
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_vectors):
            ids, scores, _ = pivot_table.search(query_id, query, k)
            results.append(
                [
                    np.full(len(ids), query_id),
                    ids,
                    scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64),
                ]
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _prepare_vectors(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Drop rows containing nulls and deduplicate by id. Return the vectors and the number of blocks."""
    rows = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    rows = rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), max(
        1, math.ceil(rows.count() / block_rows)
    )


def _group_by_block_pair(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    bucketed = df.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
    replicated = bucketed.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )
    # Blocks are small but compute-intensive, so adaptive query execution must not coalesce their partitions.
    block_keys = ("query_block", "candidate_block")
    return replicated.repartition(
        min(2 * num_blocks * num_other_blocks, MAX_TASKS), *block_keys
    ).groupBy(*block_keys)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    pivots: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and self-matches are excluded. Each side is shuffled once per block of the other,
    so raise ``block_rows`` as far as memory allows for large inputs.

    Rows with a null id, vector or component are dropped. Duplicate ids keep only their smallest
    vector. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    If either input is empty, the result is empty.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be at least 1")
    queries, num_query_blocks = _prepare_vectors(queries, block_rows)
    candidates, num_candidate_blocks = _prepare_vectors(candidates, block_rows)
    block_pairs = _group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).cogroup(
        _group_by_block_pair(
            candidates,
            "candidate_block",
            num_candidate_blocks,
            "query_block",
            num_query_blocks,
        )
    )
    block_results = block_pairs.applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k, pivots
        ),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
