"""String normalization, validation and lookup expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column | str, null_tokens: Sequence[str] = ()) -> Column:
    """Trim spaces, returning null if the result is empty or one of ``null_tokens``."""
    value = F.trim(text)
    for token in ("", *null_tokens):
        value = F.nullif(value, F.lit(token))
    return value


def lookup_key(text: Column | str) -> Column:
    """Normalize a value for comparisons that ignore case and surrounding spaces."""
    return F.upper(blank_to_null(text))


def is_filled(text: Column | str) -> Column:
    """Return whether the value is non-null and non-empty. A string of spaces counts as non-empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def placeholder_to_null(number_col: Column | str) -> Column:
    """Replace placeholder registration numbers such as N/A and 0000000000 with null."""
    return F.when(
        F.rlike(number_col, F.lit("[1-9]")),
        F.col(number_col) if isinstance(number_col, str) else number_col,
    )


def normalize_email(text: Column | str, pattern: str) -> Column:
    """Return the lowercased email address if it fully matches ``pattern``, otherwise null."""
    email = F.lower(text)
    return F.when(email.rlike(rf"\A(?:{pattern})\z"), email)


def map_value(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a value case-insensitively in a small static mapping, returning null if it is not found.

    If keys differ only in case, the smallest target value is used.
    """
    lookup: dict[str, str] = {}
    for source, target in mapping.items():
        lookup[source.upper()] = min(target, lookup.get(source.upper(), target))
    map_literal = F.from_json(F.lit(json.dumps(lookup)), "map<string,string>")
    return F.try_element_at(map_literal, F.upper(text))


def join_labels(separator: str, conditions: Mapping[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, in the given order. Return null if there are none."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.nullif(F.concat_ws(separator, *labels), F.lit(""))
