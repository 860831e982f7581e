"""The results of the cleansing jobs in DuckDB SQL."""

from collections.abc import Iterable, Mapping

from regsift.rules import (
    COUNTRY_CODES,
    DATE_PATTERNS,
    EMAIL_PATTERN,
    INDUSTRIES,
    STATE_CODES,
    STATUSES,
)
from regsift.schema import BUSINESS_COLUMNS, SOURCE_COLUMNS

# Each date pattern as a shape and as a strptime format.
_DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "M/d/yy": (r"\d\d?/\d\d?/\d\d", "%m/%d/%Y"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "d/M/yy": (r"\d\d?/\d\d?/\d\d", "%d/%m/%Y"),
    "dd/MM/yyyy": (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
    "MM-dd-yy": (r"\d\d-\d\d-\d\d", "%m-%d-%Y"),
    "MM-dd-yyyy": (r"\d\d-\d\d-\d{4}", "%m-%d-%Y"),
    "d-MMM-yy": (r"\d\d?-[A-Za-z]{3}-\d\d", "%d-%b-%Y"),
}
MONTH_FIRST_PATTERNS = DATE_PATTERNS["incorporation_date"]
DAY_FIRST_PATTERNS = (
    "yyyy-MM-dd",
    "d/M/yy",
    "dd/MM/yyyy",
    "M/d/yy",
    "M/d/yyyy",
    "MM-dd-yy",
    "MM-dd-yyyy",
    "d-MMM-yy",
)


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """The template once per column, with ``{0}`` standing for the column's name."""
    return separator.join(template.format(name) for name in columns)


def trimmed(text: str) -> str:
    """The text without surrounding spaces; null if nothing is left."""
    return f"nullif(trim({text}, ' '), '')"


def upper(text: str) -> str:
    """DuckDB maps case one character to one, so the common exception is spelt out."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def parse_date_sql(text: str, patterns: Iterable[str]) -> str:
    """The first date that one of the patterns reads from the text."""
    readings = []
    for pattern in patterns:
        shape, layout = _DATE_FORMATS[pattern]
        with_century = f"left({text}, -2) || if(right({text}, 2) >= '50', '19', '20') || right({text}, 2)"
        readings.append(
            f"CASE WHEN regexp_full_match({text}, '{shape}') AND NOT contains({text}, '0000') "
            f"THEN try_strptime({text if 'yyyy' in pattern else with_century}, '{layout}')::DATE END"
        )
    return f"coalesce({', '.join(readings)})"


def _map_values_sql(text: str, mapping: Mapping[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN '{key.upper()}' THEN '{value}'" for key, value in mapping.items()
    )
    return f"CASE {upper(text)} {branches} ELSE {otherwise} END"


def cleanse_sql(table: str, keep_empty_industry: bool = False) -> str:
    """A table of raw records after the whole cleansing chain."""
    industry = _map_values_sql("industry", INDUSTRIES, "industry")
    return f"""
SELECT * REPLACE (
    {parse_date_sql("incorporation_date", MONTH_FIRST_PATTERNS)} AS incorporation_date,
    {parse_date_sql("last_update", ["M/d/yy"])} AS last_update,
    {_map_values_sql("country", COUNTRY_CODES, "country_code")} AS country_code,
    {_map_values_sql("state", STATE_CODES, "state_code")} AS state_code,
    {_map_values_sql("status", STATUSES, "status")} AS status,
    {industry if keep_empty_industry else trimmed(industry)} AS industry,
    CASE WHEN regexp_full_match(lower(contact_email), '{EMAIL_PATTERN}') THEN lower(contact_email) END AS contact_email)
FROM (SELECT * REPLACE ({each(trimmed("{0}") + " AS {0}", SOURCE_COLUMNS)}) FROM {table})"""


SOURCE_COLUMNS_SQL = ", ".join(SOURCE_COLUMNS)
BUSINESS_COLUMNS_SQL = ", ".join(BUSINESS_COLUMNS)

CLEAN_ENTITIES = cleanse_sql("legacy_entities")
CLEAN_WITH_RAW = cleanse_sql(
    f"(SELECT *, {each('{0} AS raw_{0}', SOURCE_COLUMNS)} FROM legacy_entities)"
)
CLEAN_UPDATES = cleanse_sql("(SELECT DISTINCT * FROM entity_updates)")

BLANKS_AND_TOKENS_TO_NULL = f"""
SELECT {each("nullif(" + trimmed("{0}") + ", 'NULL') AS {0}", SOURCE_COLUMNS)} FROM legacy_entities"""

PARSE_ENTITY_DATES = f"""
SELECT raw_entity_id AS entity_id, raw_incorporation_date AS incorporation_text,
    raw_last_update AS last_update_text, incorporation_date, last_update
FROM ({CLEAN_WITH_RAW})"""

_DATES_IN_BOTH_ORDERS = f"""
SELECT raw_entity_id AS entity_id, country_code, raw_incorporation_date AS incorporation_text,
    incorporation_date AS month_first, {parse_date_sql(trimmed("raw_incorporation_date"), DAY_FIRST_PATTERNS)} AS day_first
FROM ({CLEAN_WITH_RAW})"""

PARSE_DATES_DAY_FIRST = f"""
SELECT entity_id, incorporation_text, day_first AS incorporation_date, day_first IS DISTINCT FROM month_first AS differs
FROM ({_DATES_IN_BOTH_ORDERS})"""

INFER_DATE_ORDER_BY_COUNTRY = f"""
WITH votes AS (
    SELECT *, CASE
        WHEN month_first IS NULL OR NOT contains(incorporation_text, '/') THEN 0
        WHEN try_cast(split_part(incorporation_text, '/', 1) AS INT) > 12 THEN 1
        WHEN try_cast(split_part(incorporation_text, '/', 2) AS INT) > 12 THEN -1
        ELSE 0 END AS vote
    FROM ({_DATES_IN_BOTH_ORDERS})
), decided AS (SELECT *, sum(vote) OVER (PARTITION BY country_code) > 0 AS is_day_first FROM votes)
SELECT entity_id, country_code, incorporation_text, if(is_day_first, 'day_first', 'month_first') AS date_order,
    if(is_day_first, day_first, month_first) AS incorporation_date
FROM decided"""

STANDARDIZE_COUNTRY_CODES = f"""
SELECT raw_entity_id AS entity_id, country, {trimmed("raw_country_code")} AS old_code, country_code
FROM ({CLEAN_WITH_RAW})"""

STANDARDIZE_STATE_CODES = f"""
SELECT raw_entity_id AS entity_id, state, {trimmed("raw_state_code")} AS old_code, state_code FROM ({CLEAN_WITH_RAW})"""

STANDARDIZE_CODES_FIRST_FILLED = f"""
SELECT entity_id, {_map_values_sql("c", COUNTRY_CODES, upper("c"))} AS country_code,
    {_map_values_sql("s", STATE_CODES, upper("s"))} AS state_code
FROM (
    SELECT entity_id, coalesce({trimmed("country_code")}, {trimmed("country")}) AS c,
        coalesce({trimmed("state_code")}, {trimmed("state")}) AS s
    FROM legacy_entities)"""

STANDARDIZE_STATUS_AND_INDUSTRY = f"""
SELECT raw_entity_id AS entity_id, raw_status AS status_text, status, raw_industry AS industry_text, industry
FROM ({CLEAN_WITH_RAW})"""

CLEAN_CONTACT_EMAILS = f"""
SELECT raw_entity_id AS entity_id, raw_contact_email AS email_text, contact_email,
    CASE WHEN {trimmed("raw_contact_email")} IS NULL THEN 'missing'
        WHEN contact_email IS NULL THEN 'invalid' ELSE 'valid' END AS outcome
FROM ({CLEAN_WITH_RAW})"""

_UNPIVOT_TEMPLATE = "SELECT entity_id, '{0}' AS column_name, raw_{0} AS old_value, {0}::VARCHAR AS new_value FROM records"
_CELL_CHANGES = f"""
WITH records AS ({CLEAN_WITH_RAW})
SELECT *, CASE
    WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged'
    WHEN new_value IS NULL THEN 'nulled'
    WHEN {trimmed("old_value")} IS NULL THEN 'filled'
    WHEN {trimmed("old_value")} = new_value THEN 'trimmed'
    ELSE 'rewritten' END AS change_kind
FROM ({each(_UNPIVOT_TEMPLATE, SOURCE_COLUMNS, " UNION ALL ")})"""

CLEANSING_CHANGE_LOG = (
    f"SELECT * FROM ({_CELL_CHANGES}) WHERE change_kind <> 'unchanged'"
)

CLEANSING_CHANGE_COUNTS = f"""
SELECT column_name,
    {each("count(*) FILTER (change_kind = '{0}') AS {0}_count", ["nulled", "filled", "trimmed", "rewritten"])},
    count(*) FILTER (change_kind = 'unchanged') AS unchanged_count
FROM unnest({list(SOURCE_COLUMNS)}) AS names(column_name) LEFT JOIN ({_CELL_CHANGES}) USING (column_name)
GROUP BY column_name"""

CAST_TO_TARGET_TYPES = f"""
SELECT number AS entity_id, {BUSINESS_COLUMNS_SQL}, CASE WHEN number IS NULL THEN source_id END AS unreadable_id
FROM (
    SELECT {BUSINESS_COLUMNS_SQL}, entity_id AS source_id,
        CASE WHEN regexp_full_match(entity_id, '[0-9]+') THEN try_cast(entity_id AS BIGINT) END AS number
    FROM ({CLEAN_ENTITIES}))"""
