"""Match keys and ranking criteria for deduplicating company records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regsift.schema import BUSINESS_COLUMNS, DATE_COLUMNS


def company_key(
    number_col: Column | str = "registration_number",
    name_col: Column | str = "entity_name",
) -> Column:
    """Build a company key from the registration number, falling back to the name. Null if both are null.

    The prefix prevents collisions between names and numbers.
    """
    return F.coalesce(F.concat(F.lit("R"), number_col), F.concat(F.lit("N"), name_col))


def spelling_key(number_col: str, name_col: str) -> Column:
    """Build a composite key of number and name that never collides with a company key. Null if either is null.

    Appending the number's length makes the key unique per pair while still sorting by number first.
    """
    return F.expr(
        f"concat('S', {number_col}, {name_col}, ':', octet_length({number_col}))"
    )


def key_kind(key_col: str = "company") -> Column:
    """Return the company key's type: 'registration' or 'name'."""
    return F.when(F.col(key_col).startswith("R"), "registration").otherwise("name")


def key_value(key_col: str = "company") -> Column:
    """Extract the registration number or name from a company key."""
    return F.substr(key_col, F.lit(2))


def completeness() -> Column:
    """Score completeness from 0 to 10 by counting non-null dates and non-empty strings in the business columns."""
    conditions = [
        f"{name} IS NOT NULL" if name in DATE_COLUMNS else f"{name} != ''"
        for name in BUSINESS_COLUMNS
    ]
    return F.expr(" + ".join(f"if({condition}, 1, 0)" for condition in conditions))


def name_length() -> Column:
    """Return the length of the entity name in code points, or 0 if it is null."""
    return F.coalesce(F.length("entity_name"), F.lit(0))
