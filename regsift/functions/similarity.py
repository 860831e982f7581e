"""String similarity based on Levenshtein distance, measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longer string as a bigint, so multiplying two lengths cannot overflow."""
    return F.greatest(F.length(left), F.length(right)).cast("bigint")


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - distance / max_length``, or null if either string is null or both are empty."""
    return 1 - F.try_divide(F.levenshtein(left, right), max_length(left, right))


def bounded_edit_distance(
    left: Column | str, right: Column | str, max_edits: Column
) -> Column:
    """Return the edit distance, or -1 if it exceeds ``max_edits``. Much cheaper than the unbounded distance."""
    return F.call_function("levenshtein", left, right, max_edits.cast("int"))


def char_bitmask(text: Column) -> Column:
    """Build a 64-bit mask recording which characters occur in a string and which occur more than once.

    Each bit set for one string but not the other implies at least one edit, so
    ``count_missing_chars`` is a lower bound on their edit distance.
    """

    def char_to_bit(char: Column, index: Column) -> Column:
        bit_position = F.ascii(char) % 32 + F.when(
            F.instr(text, char) <= index, 32
        ).otherwise(0)
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return F.aggregate(
        F.transform(F.split(text, ""), char_to_bit),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(x),
    )


def count_missing_chars(left_mask: Column, right_mask: Column) -> Column:
    """Return a lower bound on the number of characters in the left string that are missing from the right."""
    return F.bit_count(left_mask.bitwiseAND(F.bitwise_not(right_mask)))
