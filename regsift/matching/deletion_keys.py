"""Candidate generation for the edit distance join on short texts.

Two texts within e edits become equal after deleting at most e characters from each (Bocek, Hunt
and Stiller, "Fast similarity search in large dictionaries"). These deletion variants are the join keys.
Only texts within a few characters of a key can generate it, so the alphabet size bounds key skew.

A text has many keys but few distinct key suffixes, and equal keys share a suffix. Each text is therefore
shuffled once per suffix, to that suffix's *bucket*, where the full keys are generated and compared.
Twelve characters with two edits produce 79 keys but only 10 rows. Oversized buckets are split using
longer suffixes. Rows are shuffled in compressed batches (see ``parcels``).
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.functions.similarity import char_bitmask
from regsift.matching import key_buckets, parcels
from regsift.matching.key_buckets import MAX_EDITS, MAX_LENGTH
from regsift.operators.skew import lookup_join, get_shuffle_partitions

SUFFIX_LENGTH = 3
KEYS_PER_BUCKET = 4_000_000
# Small buckets are processed together in batches of roughly this many keys.
KEYS_PER_BATCH = 50_000

# Pickle the helper modules by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(key_buckets)
cloudpickle.register_pickle_by_value(parcels)


def candidates(texts: DataFrame) -> DataFrame:
    """Return candidates ``a_id``, ``b_id`` covering all close pairs among the given short texts."""
    return collisions(texts, screened=True).distinct()


def collisions(texts: DataFrame, screened: bool = False) -> DataFrame:
    """Return pairs ``a_id``, ``b_id`` that share a deletion key, prefiltered to plausible matches if ``screened``."""
    rows, key_count = assign_buckets(texts)
    partition_count = max(get_shuffle_partitions(texts), key_count // KEYS_PER_BUCKET)
    destination_count = 4 * partition_count
    batch_count = max(1, key_count // destination_count // KEYS_PER_BATCH)
    packed = rows.mapInArrow(
        lambda batches: key_buckets.pack_batches(batches, destination_count),
        parcels.SCHEMA,
    )
    # Texts are small but expand into many keys, so AQE must not coalesce their partitions.
    groups = packed.repartition(partition_count, "destination").groupBy("destination")
    return groups.applyInArrow(
        lambda table: key_buckets.pairs(table, batch_count, screened),
        "a_id bigint, b_id bigint",
    )


def assign_buckets(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per text and key suffix variant, along with the total number of keys the rows represent.

    ``bucket`` is a hash of the scope and suffix, ``head`` is the text before the suffix, and ``cuts``
    encodes the deletions within the suffix as described in ``key_buckets``.
    """
    rows = texts.select(
        F.col("scope").alias("bucket"),
        *["side", "length", "edits"],
        *[F.col(name).cast("double") for name in ("tolerance", "companion_tolerance")],
        F.lit(0).cast("bigint").alias("cuts"),
        F.coalesce(F.length("companion"), F.lit(-1)).alias("size"),
        F.col("text").alias("head"),
        "id",
        F.coalesce(char_bitmask(F.col("companion")), F.lit(0)).alias("sketch"),
    )
    for suffix_length in range(SUFFIX_LENGTH):
        rows = _extend_suffixes(rows.withColumn("crowded", F.lit(True)), suffix_length)
    for suffix_length in range(SUFFIX_LENGTH, MAX_LENGTH + 1):
        bucket_sizes = _compute_bucket_sizes(rows)
        key_count, needs_split = bucket_sizes.agg(
            F.sum("keys"), F.max("crowded")
        ).first()
        if not needs_split:
            break
        rows = _extend_suffixes(
            lookup_join(rows, bucket_sizes.filter("crowded").drop("keys"), ["bucket"]),
            suffix_length,
        )
    return rows, key_count or 0


def _extend_suffixes(rows: DataFrame, suffix_length: int) -> DataFrame:
    """Extend the suffix of each ``crowded`` row by one character, emitting a row per possible deletion count."""
    max_deletions = "if(crowded, least(edits - bit_count(cuts), length(head)), 0)"
    updated_columns = {
        "bucket": F.expr(
            "if(crowded, xxhash64(bucket, right(left(head, length(head) - deleted), 1)), bucket)"
        ),
        "head": F.expr("if(crowded, left(head, length(head) - deleted - 1), head)"),
        "cuts": F.expr(
            f"cuts | shiftleft(shiftleft(1L, deleted) - 1, {MAX_EDITS * suffix_length})"
        ),
    }
    variants = rows.withColumn(
        "deleted", F.expr(f"explode(sequence(0, {max_deletions}))")
    )
    return variants.withColumns(updated_columns).drop("crowded", "deleted")


def _compute_bucket_sizes(rows: DataFrame) -> DataFrame:
    """Count the ``keys`` in each bucket and flag it as ``crowded`` if it is oversized and can still be split."""
    combinations, keys_per_row = F.lit(1), F.lit(1)
    for deletions in range(1, MAX_EDITS + 1):
        combinations = combinations * (F.length("head") - deletions + 1) / deletions
        keys_per_row += F.when(
            F.col("edits") - F.bit_count("cuts") >= deletions, combinations
        ).otherwise(0)
    key_count = F.sum(keys_per_row.cast("bigint"))
    needs_split = (key_count > KEYS_PER_BUCKET) & (F.max(F.length("head")) > 0)
    return rows.groupBy("bucket").agg(
        key_count.alias("keys"), needs_split.alias("crowded")
    )
