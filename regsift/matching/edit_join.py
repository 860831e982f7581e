"""Exact similarity join on Levenshtein distance, normalized by the longer text's length.

Candidates come from equi-joins on blocking keys, chosen so that every close pair shares at least one.
Short texts use ``deletion_keys``. Long texts would generate too many of those, so they use ``chunk_keys``.
Both produce candidate id pairs, which are then verified by edit distance. When a few missed pairs are
acceptable, long texts use ``band_keys`` instead, which scales much better.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.functions.similarity import bounded_edit_distance
from regsift.matching import band_keys, chunk_keys, deletion_keys
from regsift.operators.skew import get_shuffle_partitions
from regsift.workspace import materialize

# Guards against floating-point error, e.g. 0.15 * 20 evaluating to just under 3 edits.
_FLOAT_TOLERANCE = 1e-13


def find_close_pairs(
    texts: DataFrame, exact: bool = True, balanced: bool = False
) -> DataFrame:
    """Return each pair of rows within the edit tolerance once, as structs ``left`` and ``right`` with a ``distance``.

    The input has these columns, in addition to any payload:

    ``text``
        Must not be null. Identical texts also match.
    ``scope``
        Blocking key: only rows with the same scope are paired.
    ``side``
        0 to self-join within a scope; -1 and 1 to pair left rows with right rows only.
    ``tolerance``
        The edits allowed per character of the longer text; one value per scope.
    ``companion``, ``companion_tolerance``
        Optional: a secondary text that must also match (null matches anything) and its tolerance,
        which decreases to zero as the primary text approaches its own limit. Pairs guaranteed to
        exceed it may be pruned.

    With side 0, ``left`` has the text that sorts first. If ``exact`` is false, some pairs may be missed,
    but there are no false positives. The input is repartitioned first unless it is marked as ``balanced``.
    """
    row_fields = {name: F.col(f"row.{name}") for name in ("text", "companion")}
    payload = set(texts.columns) - {"scope", "side", "tolerance", "companion_tolerance"}
    rows = materialize(
        numbered(texts, balanced).drop(*row_fields, *payload), "texts", "zstd"
    ).withColumns(row_fields)
    pairs = _generate_candidates(rows, exact)
    for side in "ab":
        pairs = pairs.join(
            rows.selectExpr(
                f"id AS {side}_id", f"row AS {side}", f"edits AS {side}_edits"
            ),
            f"{side}_id",
        )
    a_is_left = F.expr("a.side < b.side OR (a.side = b.side AND a.text < b.text)")
    return pairs.select(
        F.when(a_is_left, F.col("a")).otherwise(F.col("b")).alias("left"),
        F.when(a_is_left, F.col("b")).otherwise(F.col("a")).alias("right"),
        bounded_edit_distance(
            "a.text", "b.text", F.greatest("a_edits", "b_edits")
        ).alias("distance"),
    ).filter("distance >= 0 AND left.scope <=> right.scope")


def _generate_candidates(rows: DataFrame, exact: bool) -> DataFrame:
    """Generate candidates for short and long texts. Both searches count keys eagerly, so they run concurrently."""
    search_short = inheritable_thread_target(rows.sparkSession)(
        deletion_keys.candidates
    )
    with ThreadPoolExecutor(1) as pool:
        short_future = pool.submit(search_short, rows.filter("length < long_from"))
        if rows.filter("length >= long_from").isEmpty():
            return short_future.result()
        long_search_rows = rows.filter(
            "length >= long_from - int(long_from * edit_rate)"
        )
        if exact:
            return chunk_keys.candidates(long_search_rows).union(short_future.result())
        return (
            band_keys.candidates(long_search_rows)
            .union(short_future.result())
            .distinct()
        )


def numbered(texts: DataFrame, balanced: bool = False) -> DataFrame:
    """Add an ``id``, the text's ``length`` and allowed ``edits``, and ``long_from``, the minimum long text length.

    The original columns are preserved in the ``row`` struct, and ``scope`` is replaced by its hash.
    """
    if "companion" not in texts.columns:
        texts = texts.withColumns(
            {"companion": F.lit(""), "companion_tolerance": F.lit(0.0)}
        )
    if not balanced:
        texts = texts.repartition(get_shuffle_partitions(texts), "scope", "text")
    tolerance = F.col("tolerance") + _FLOAT_TOLERANCE
    length_cutoff = F.ceil((deletion_keys.MAX_EDITS + 1) / F.col("edit_rate"))
    return (
        texts.selectExpr(
            "*",
            "struct(*) AS row",
            "monotonically_increasing_id() AS id",
            "length(text) AS length",
        )
        .withColumns(
            {
                "scope": F.xxhash64("scope"),
                "tolerance": tolerance,
                "edit_rate": F.least(tolerance, F.lit(1)),
            }
        )
        .withColumns(
            {
                "edits": F.expr("int(length * edit_rate)"),
                "long_from": F.least(
                    length_cutoff, F.lit(deletion_keys.MAX_LENGTH + 1)
                ).cast("int"),
            }
        )
    )
