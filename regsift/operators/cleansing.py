"""Cleansing of raw records. Except for ``parse_dates_by_country``, every step is a row-level transformation
that needs no shuffle and also works on streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.dates import parse_date
from regsift.functions.text import blank_to_null, map_value, normalize_email
from regsift.operators.skew import lookup_join
from regsift.rules import CleansingRules
from regsift.schema import BUSINESS_COLUMNS, DATE_COLUMNS, SOURCE_COLUMNS


def trim_columns(
    records: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    tokens: Sequence[str] = (),
) -> DataFrame:
    """Trim the columns and replace blanks and exact matches of ``tokens`` with null."""
    return records.withColumns({name: blank_to_null(name, tokens) for name in columns})


def with_raw_copies(records: DataFrame) -> DataFrame:
    """Copy each source column so its original value remains available as ``raw(column)`` after cleansing."""
    return records.selectExpr(
        "*", *[f"string({name}) AS raw_{name}" for name in SOURCE_COLUMNS]
    )


def raw(column: str) -> Column:
    """Return the raw copy of a column, as added by ``with_raw_copies``."""
    return F.col(f"raw_{column}")


def parse_column_date(
    date_str: Column, column: str, rules: CleansingRules, date_order: str | None = None
) -> Column:
    """Parse a trimmed string using the patterns configured for the given date column."""
    return parse_date(
        date_str,
        rules.date_patterns[column],
        date_order or rules.date_order,
        rules.year_pivot,
    )


def cleanse(records: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """Trim all source columns, parse dates, and standardize codes, status, industry and email.

    Other columns pass through unchanged. Malformed values never raise an error.
    """
    return trim_columns(records).withColumns(_standardization_expressions(rules))


def _standardization_expressions(rules: CleansingRules) -> dict[str, Column]:
    exprs = {name: parse_column_date(F.col(name), name, rules) for name in DATE_COLUMNS}
    for source, target, mapping in (
        ("country", "country_code", rules.countries),
        ("state", "state_code", rules.states),
        ("status", "status", rules.statuses),
        ("industry", "industry", rules.industries),
    ):
        exprs[target] = F.coalesce(map_value(source, mapping), target)
        if "" in mapping.values() and not rules.keep_empty_targets:
            exprs[target] = F.nullif(exprs[target], F.lit(""))
    exprs["contact_email"] = normalize_email("contact_email", rules.email_pattern)
    return exprs


def standardize_codes_with_fallback(
    records: DataFrame, rules: CleansingRules = CleansingRules()
) -> DataFrame:
    """Standardize country and state codes for sources whose codes are more reliable than their names.

    Look up the code, falling back to the name if the code is blank. Unmapped values are only upper-cased.
    """
    exprs = {}
    for code, name, mapping in (
        ("country_code", "country", rules.countries),
        ("state_code", "state", rules.states),
    ):
        lookup_key = F.coalesce(blank_to_null(code), blank_to_null(name))
        exprs[code] = F.coalesce(map_value(lookup_key, mapping), F.upper(lookup_key))
    return records.withColumns(exprs)


def parse_dates_by_country(
    records: DataFrame, rules: CleansingRules = CleansingRules()
) -> DataFrame:
    """Cleanse records, parsing each incorporation date with the ``date_order`` inferred for its country.

    The order follows the majority of the country's unambiguous slash-separated dates, such as 25/6/18.
    Ties default to month first. The raw columns are retained in the output.
    """
    cleaned = cleanse(with_raw_copies(records), rules).withColumns(
        {
            "_text": F.trim(raw("incorporation_date")),
            "_country": F.coalesce("country_code", F.lit("")),
        }
    )
    date_str = F.col("_text")
    first_part, second_part = (
        F.split_part(date_str, F.lit("/"), F.lit(part)).try_cast("int")
        for part in (1, 2)
    )
    day_first_countries = (
        cleaned.filter(date_str.contains("/") & F.isnotnull("incorporation_date"))
        .groupBy("_country")
        .agg(
            (F.count_if(first_part > 12) > F.count_if(second_part > 12)).alias(
                "_day_first"
            )
        )
        .filter("_day_first")
    )
    day_first, month_first = (
        parse_column_date(date_str, "incorporation_date", rules, order)
        for order in ("day_first", "month_first")
    )
    return (
        lookup_join(cleaned, day_first_countries, ["_country"])
        .withColumn(
            "date_order",
            F.when(F.col("_day_first"), "day_first").otherwise("month_first"),
        )
        .withColumn(
            "incorporation_date",
            F.when(F.col("_day_first"), day_first).otherwise(month_first),
        )
        .drop("_text", "_country", "_day_first")
    )


def to_typed_target(cleaned: DataFrame) -> DataFrame:
    """Select the business columns with the source id cast to bigint. Invalid ids go to ``unreadable_id``."""
    source_id = F.col("entity_id")
    numeric_id = F.when(source_id.rlike(r"\A[0-9]+\z"), source_id.try_cast("bigint"))
    return cleaned.select(
        numeric_id.alias("entity_id"),
        *BUSINESS_COLUMNS,
        F.when(numeric_id.isNull(), source_id).alias("unreadable_id"),
    )
