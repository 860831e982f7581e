"""Candidate generation for the edit distance join on long texts.

Each text is split into *chunks*. Since e edits change at most e chunks, one of any e + 1 appears
unchanged, at a nearby offset, among the sliding *windows* of a matching text: all of its substrings of
the same width. The rarest chunks are used as join keys, which avoids common words like LIMITED (Qin et
al., "Efficient exact edit similarity query processing with the asymmetric signature scheme").

Hot keys are never dropped. Their rows are salted across many tasks, which compare the texts locally
so that only close pairs are emitted.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from regsift.functions.similarity import char_bitmask, count_missing_chars
from regsift.matching import bit_parallel
from regsift.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from regsift.workspace import materialize

FREQUENT_KEY_ROWS = 500
ROWS_PER_TILE_SIDE = 2_000

# Pickle the helper module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(bit_parallel)


def candidates(texts: DataFrame) -> DataFrame:
    """Return candidates ``a_id``, ``b_id`` covering all close pairs whose longer text reaches length ``long_from``."""
    counted = materialize(_count_windows(texts), "windows")
    windows = _with_join_key(counted, "side")
    chunks = materialize(_select_rarest_chunks(counted), "chunks")

    is_frequent = F.col("window_count") > FREQUENT_KEY_ROWS
    hits = _join_on_rare_keys(chunks.filter(~is_frequent), windows.filter(~is_frequent))
    if not chunks.filter(is_frequent).isEmpty():
        hits = hits.union(
            _join_on_frequent_keys(
                chunks.filter(is_frequent), windows.filter(is_frequent)
            )
        )
    return (
        hits.groupBy("a_id", "b_id", "spare")
        .count()
        .filter("count > spare")
        .select("a_id", "b_id")
    )


def _chunk_width() -> Column:
    """Return the largest chunk width that gives every long text more chunks than allowed edits.

    The limiting case is either the shortest long text or the shortest one that is allowed one more edit.
    """
    min_chunks = "(int(long_from * edit_rate) + 1)"
    return F.expr(
        f"int(least(long_from / {min_chunks}, ceil({min_chunks} / edit_rate) / ({min_chunks} + 1)))"
    )


def _count_windows(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per window, with that window's frequency on the left and right sides."""
    enriched = texts.withColumns(
        {"width": _chunk_width(), "sketch": char_bitmask(F.col("text"))}
    )
    windows = enriched.withColumn(
        "start", F.expr("explode(sequence(0, length - width))")
    ).selectExpr(
        "xxhash64(scope, substr(text, start + 1, width)) AS piece",
        f"if(length <= {bit_parallel.WORD_BITS}, text, NULL) AS text",
        "length >= long_from AND if(width = 0, start, start % width) = 0 AS is_chunk",
        "if(width = 0, 0, least(edits DIV 8, length DIV width - edits - 1)) AS spare",
        *["id", "side", "length", "start", "sketch", "edits"],
    )
    left_count = F.count_if(F.col("side") <= 0)
    right_count = F.count_if(F.col("side") >= 0)
    return with_group_aggregates(
        windows, ["piece"], on_left=left_count, on_right=right_count
    )


def _with_join_key(windows: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    """Add the join ``key`` shared with identical windows on ``side``, and their frequency as ``window_count``."""
    return windows.selectExpr(
        f"xxhash64(piece, {side}) AS key",
        f"if({side} < 0, on_left, on_right) AS window_count",
        *["text", "id", "length", "start", "sketch", *extra_columns],
    )


def _select_rarest_chunks(windows: DataFrame) -> DataFrame:
    """Select each text's rarest chunks. A matching text must contain more than ``spare`` of them as windows.

    Very long texts share chunks by chance, so they emit ``spare`` extra chunks and require that many more hits.
    """
    rarest_first = Window.partitionBy("id").orderBy("window_count", "start")
    return (
        _with_join_key(windows.filter("is_chunk"), "-side", "edits", "spare", "side")
        .withColumn("rarity", F.row_number().over(rarest_first))
        # In a self-join, a chunk that occurs once can only match its own text.
        .filter("rarity <= edits + 1 + spare AND window_count > 1 - abs(side)")
        .drop("rarity", "side")
    )


def _join_on_rare_keys(chunks: DataFrame, windows: DataFrame) -> DataFrame:
    """Join chunks to windows on ``key``, keeping pairs that pass the position and character filters."""
    edits, shift, length_diff = map(
        F.expr, ("long.edits", "long.start - short.start", "long.length - short.length")
    )
    return (
        windows.alias("short")
        .join(chunks.alias("long").hint("merge"), "key")
        .filter(
            "long.length > short.length OR (long.length = short.length AND long.id > short.id)"
        )
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= edits)
        .filter(
            count_missing_chars(F.col("long.sketch"), F.col("short.sketch")) <= edits
        )
        .filter(
            count_missing_chars(F.col("short.sketch"), F.col("long.sketch"))
            <= edits - length_diff
        )
        .selectExpr("long.id AS a_id", "short.id AS b_id", "spare")
    )


def _join_on_frequent_keys(chunks: DataFrame, windows: DataFrame) -> DataFrame:
    """Join chunks to windows on hot keys, salting both sides into strips and cogrouping each strip pair (tile)."""
    strip_counts = chunks.groupBy("key").agg(
        F.ceil(F.count("*") / ROWS_PER_TILE_SIDE).alias("chunk_strips"),
        F.ceil(F.max("window_count") / ROWS_PER_TILE_SIDE).alias("window_strips"),
    )
    tile_keys = ("key", "chunk_strip", "window_strip")

    def group_by_tile(df: DataFrame, this_side: str, other_side: str) -> GroupedData:
        salted = lookup_join(df, strip_counts, ["key"], "inner").selectExpr(
            "*",
            f"pmod(xxhash64(id, start), {this_side}_strips) AS {this_side}_strip",
            f"explode(sequence(0, {other_side}_strips - 1)) AS {other_side}_strip",
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
        return salted.repartition(get_shuffle_partitions(df), *tile_keys).groupBy(
            *tile_keys
        )

    tiles = group_by_tile(chunks, "chunk", "window").cogroup(
        group_by_tile(windows, "window", "chunk")
    )
    return tiles.applyInArrow(
        bit_parallel.close_hits, "a_id bigint, b_id bigint, spare bigint"
    )
