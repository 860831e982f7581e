"""Approximate candidate generation for the edit-distance join on long texts. May miss a few matching pairs.

Uses banded MinHash (LSH). Each band sorts character bigrams by its own hash function, and a text's
key for that band is its first few bigrams. Texts that differ only by typos collide in some band.
Texts that merely share common words almost never do, although they often share chunks in the exact
search. False negatives are most likely for pairs at the edit threshold, with edits spread across the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.functions.similarity import char_bitmask, count_missing_chars
from regsift.operators.skew import salted_join
from regsift.workspace import materialize

BANDS = 64
# Bigrams per key = KEY_STRENGTH / edit rate, which keeps the collision probability the same at any edit threshold.
KEY_STRENGTH = 1.2


def find_collisions(texts: DataFrame) -> DataFrame:
    """Return text pairs, aliased ``a`` and ``b``, once per band in which they collide. Hot keys are not dropped."""
    padded = texts.withColumns(
        {
            "padded": F.expr("concat('^', text, '$')"),
            "sketch": char_bitmask(F.col("text")),
        }
    )
    bigram_hashes = "array_distinct(transform(sequence(1, length + 1), at -> xxhash64(substr(padded, at, 2))))"
    # Materialize so the planner doesn't recompute a text's bigrams for every band.
    with_bigrams = materialize(
        padded.withColumn("pairs", F.expr(bigram_hashes)).drop("row", "text", "padded"),
        "character-pairs",
    )
    key_size = f"int(round({KEY_STRENGTH} / greatest(edit_rate, 0.01)))"
    min_hashes = f"slice(sort_array(transform(pairs, pair -> xxhash64(band, pair))), 1, {key_size})"
    keys = with_bigrams.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    ).selectExpr(
        f"xxhash64(scope, {min_hashes}) AS key",
        "id",
        "side",
        "length",
        "edits",
        "sketch",
    )
    keys = materialize(keys, "band-keys")
    left, right = (
        keys.withColumn("key", F.expr(f"xxhash64(key, {side})"))
        for side in ("side", "-side")
    )
    return salted_join(
        left.alias("a"), right.alias("b").hint("merge"), ["key"], "inner"
    ).filter("a.id < b.id")


def candidates(texts: DataFrame) -> DataFrame:
    """Return distinct candidate pairs (``a_id``, ``b_id``) that include nearly all matches among the texts."""
    a, b = F.col("a.sketch"), F.col("b.sketch")
    distance_lower_bound = F.greatest(
        F.expr("abs(a.length - b.length)"),
        count_missing_chars(a, b),
        count_missing_chars(b, a),
    )
    candidate_pairs = find_collisions(texts).filter(
        distance_lower_bound <= F.greatest("a.edits", "b.edits")
    )
    return candidate_pairs.selectExpr("a.id AS a_id", "b.id AS b_id").distinct()
