"""DuckDB SQL equivalents of the profiling queries."""

from regsift.queries.cleansing_sql import (
    CLEAN_ENTITIES,
    DAY_FIRST_PATTERNS,
    MONTH_FIRST_PATTERNS,
    parse_date_sql,
    each,
    trimmed,
)
from regsift.queries.dedup_sql import DEDUP_ENTITIES
from regsift.queries.validation_sql import WITHIN_LENGTH_LIMITS
from regsift.schema import DATE_COLUMNS, LENGTH_LIMITS, SOURCE_COLUMNS

_COLUMN_PROFILE_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) AS total_records, count({0}) AS non_null_count,
    count(*) FILTER (coalesce({0}, '') = '') AS null_or_empty_count,
    count(*) FILTER (regexp_full_match({0}, ' +')) AS spaces_only_count,
    count(*) FILTER (regexp_matches({0}, '[^ ]')) AS filled_count
FROM legacy_entities"""
PROFILE_SOURCE_COLUMNS = each(_COLUMN_PROFILE_TEMPLATE, SOURCE_COLUMNS, " UNION ALL ")

_FREQUENT_VALUES_TEMPLATE = """
SELECT '{0}' AS column_name, {0} AS value, count(*) AS estimated_rows FROM records WHERE {0} IS NOT NULL
GROUP BY {0} HAVING 1000 * count(*) >= (SELECT count(*) FROM records)"""
FREQUENT_KEY_VALUES = f"""
WITH records AS ({CLEAN_ENTITIES})
{each(_FREQUENT_VALUES_TEMPLATE, ["registration_number", "entity_name", "contact_email"], " UNION ALL ")}"""

DUPLICATE_SOURCE_IDS = f"""
SELECT id AS entity_id, count(*) AS row_count, count(DISTINCT [{", ".join(SOURCE_COLUMNS[1:])}]) AS version_count
FROM (SELECT *, {trimmed("entity_id")} AS id FROM legacy_entities)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

_RAW_DATES_TEMPLATE = (
    "SELECT '{0}' AS column_name, "
    + trimmed("{0}")
    + " AS written FROM legacy_entities"
)
_DATE_FORMAT_CASES = " ".join(
    f"WHEN {parse_date_sql('written', [pattern])} IS NOT NULL THEN '{pattern}'"
    for pattern in MONTH_FIRST_PATTERNS
)
DATE_FORMAT_CENSUS = f"""
SELECT column_name, pattern, count(*) AS value_count, count(*) FILTER (month_first <> day_first) AS ambiguous_count,
    min(month_first) AS earliest, max(month_first) AS latest
FROM (
    SELECT column_name, CASE WHEN written IS NULL THEN 'missing' {_DATE_FORMAT_CASES} ELSE 'unreadable' END AS pattern,
        {parse_date_sql("written", MONTH_FIRST_PATTERNS)} AS month_first, {parse_date_sql("written", DAY_FIRST_PATTERNS)} AS day_first
    FROM ({each(_RAW_DATES_TEMPLATE, DATE_COLUMNS, " UNION ALL ")}))
GROUP BY column_name, pattern"""

FIELD_LENGTH_OVERFLOWS = f"WITH records AS ({CLEAN_ENTITIES}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {limit} AS length_limit,
        count(*) FILTER (length({name}) > {limit}) AS overflow_rows, coalesce(max(length({name})), 0)::INT AS longest
    FROM records""" for name, limit in LENGTH_LIMITS.items()
)

_INTEGRITY_CHECKS_TEMPLATE = f"""
SELECT '{{0}}' AS data_set, 'repeated_id' AS check_name, count(*) AS violations
FROM (SELECT entity_id FROM {{0}} GROUP BY entity_id HAVING count(entity_id) > 1)
UNION ALL SELECT '{{0}}', 'null_required', count(*) FROM {{0}} WHERE entity_name IS NULL OR entity_type IS NULL
UNION ALL SELECT '{{0}}', 'over_length', count(*) FROM {{0}} WHERE NOT {WITHIN_LENGTH_LIMITS}"""
TARGET_INTEGRITY_CHECKS = f"""
WITH incoming AS ({DEDUP_ENTITIES}), loaded AS (FROM loaded_entities)
SELECT *, violations = 0 AS passed FROM ({each(_INTEGRITY_CHECKS_TEMPLATE, ["incoming", "loaded"], " UNION ALL ")})"""

STATE_COUNTRY_MISMATCHES = f"""
SELECT state_code, country_code, count(*) AS row_count, first(country_code) OVER commonest_first AS usual_country,
    first(count(*)) OVER commonest_first AS usual_rows
FROM ({CLEAN_ENTITIES}) WHERE state_code IS NOT NULL AND country_code IS NOT NULL GROUP BY state_code, country_code
WINDOW commonest_first AS (PARTITION BY state_code ORDER BY count(*) DESC, country_code)
QUALIFY country_code <> usual_country"""
