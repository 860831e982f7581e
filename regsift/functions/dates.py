"""Strict date parsing for multiple formats.

A string is parsed only if it matches the format's regex, so each non-matching format costs a failed
match rather than an exception. Two-digit years are expanded to four digits before parsing, so
results do not depend on the current date or the session's parser policy.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_FIELD_SHAPES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
}


def date_pattern_to_regex(pattern: str) -> str:
    """Convert a date pattern such as ``d-MMM-yy`` to a regex that matches the entire string."""
    parts = re.split("(y+|M+|d+|[A-Za-z])", pattern)
    fields = parts[1::2]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or not set(
        fields
    ) <= set(_FIELD_SHAPES):
        raise ValueError(
            f"date pattern {pattern!r} needs a year, a month and a day out of {', '.join(_FIELD_SHAPES)}"
        )
    if "yy" in fields and "yy" not in (pattern[:2], pattern[-2:]):
        raise ValueError(
            f"date pattern {pattern!r} must have its two-digit year first or last"
        )
    return (
        r"\A"
        + "".join(_FIELD_SHAPES.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )


def parse_with_pattern(text: Column, pattern: str, year_pivot: int = 50) -> Column:
    """Parse the entire string as a date using one pattern, returning null on failure."""
    matches_pattern = text.rlike(date_pattern_to_regex(pattern))
    if "yyyy" in pattern:
        return F.when(matches_pattern, F.try_to_date(text, pattern))
    year_first = pattern.startswith("yy")
    century = F.when(
        F.substring(text, 1 if year_first else -2, 2) >= f"{year_pivot:02d}", "19"
    ).otherwise("20")
    expanded_text = F.overlay(text, century, 1 if year_first else F.length(text) - 1, 0)
    return F.when(
        matches_pattern, F.try_to_date(expanded_text, pattern.replace("yy", "yyyy"))
    )


def in_order(patterns: Sequence[str], date_order: str) -> list[str]:
    """Sort day-first patterns to the front if ``date_order`` is 'day_first', otherwise to the back."""
    return sorted(
        patterns,
        key=lambda pattern: pattern.startswith("d") != (date_order == "day_first"),
    )


def parse_date(
    text: Column,
    patterns: Sequence[str],
    date_order: str = "month_first",
    year_pivot: int = 50,
) -> Column:
    """Try the patterns in priority order and return the first valid date, or null if all fail."""
    return F.coalesce(
        *[
            parse_with_pattern(text, pattern, year_pivot)
            for pattern in in_order(patterns, date_order)
        ]
    )


def find_matching_pattern(
    text: Column, patterns: Sequence[str], year_pivot: int = 50
) -> Column:
    """Return the first pattern that parses the string, or null if none does."""
    return F.coalesce(
        *[
            F.when(parse_with_pattern(text, pattern, year_pivot).isNotNull(), pattern)
            for pattern in patterns
        ]
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
