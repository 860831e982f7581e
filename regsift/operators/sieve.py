"""Bloom-style pre-filtering to avoid shuffling wide rows that a join or aggregation does not need.

The key set may be too large to broadcast, so each key sets two bits in a bounded-size bitmap table,
which is broadcast instead. The false positive rate grows with the number of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIEVE_WORDS = 2**20


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 12), F.lit(SIEVE_WORDS))


def _bits(key_hash: Column) -> Column:
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_mask, second_mask = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    return first_mask.bitwiseOR(second_mask)


def split_by_hash_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of ``key_hash`` against ``hashes_df.hash``."""
    bitmap_df = hashes_df.groupBy(_word(F.col("hash")).alias("_word")).agg(
        F.bit_or(_bits(F.col("hash"))).alias("_bits")
    )
    joined_df = df.join(
        F.broadcast(bitmap_df), _word(key_hash) == F.col("_word"), "left"
    )
    might_match = (
        _bits(key_hash).bitwiseAND(F.bitwise_not(F.coalesce("_bits", F.lit(0)))) == 0
    )
    return joined_df.filter(might_match).drop(*bitmap_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bitmap_df.columns)
