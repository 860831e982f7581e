"""DuckDB reference queries for the deduplication jobs."""

from regsift.queries.cleansing_sql import (
    BUSINESS_COLUMNS_SQL,
    CLEAN_ENTITIES,
    CLEAN_WITH_RAW,
    SOURCE_COLUMNS_SQL,
    each,
    upper,
)
from regsift.schema import BUSINESS_COLUMNS, DATE_COLUMNS, LENGTH_LIMITS, SOURCE_COLUMNS

LABEL_COLUMNS_SQL = "entity_id, entity_name, registration_number"
COMPANY_PARTITION_KEYS = (
    "registration_number, CASE WHEN registration_number IS NULL THEN entity_name END"
)
COMPANY_KEY = """if(registration_number IS NULL, 'name', 'registration') AS key_kind,
    coalesce(registration_number, entity_name) AS key_value"""
IS_KEY_MISSING = "(registration_number IS NULL AND entity_name IS NULL)"
COMPLETENESS = f"""({each("coalesce({0} <> '', false)::INT", LENGTH_LIMITS, " + ")}
    + {each("({0} IS NOT NULL)::INT", DATE_COLUMNS, " + ")})"""
_TIEBREAK_ORDER = each("{0} NULLS LAST", SOURCE_COLUMNS)
BEST_RECORD_ORDER = f"{COMPLETENESS} DESC, last_update DESC NULLS LAST, length(entity_name) DESC NULLS LAST, {_TIEBREAK_ORDER}"


def distance(left: str, right: str) -> str:
    """Build a Levenshtein distance expression. DuckDB counts bytes, so map each character to a unique byte first."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    encoded = [
        f"translate({expr}, {alphabet}, {ascii_chars})" for expr in (left, right)
    ]
    is_ascii = f"strlen({left} || {right}) = length({left} || {right})"
    return f"CASE WHEN {is_ascii} THEN levenshtein({left}, {right}) ELSE levenshtein({encoded[0]}, {encoded[1]}) END"


def similarity(left: str, right: str) -> str:
    """Build a normalized Levenshtein similarity expression: 1 - distance / length of the longer string."""
    return f"(1 - ({distance(left, right)})::DOUBLE / greatest(length({left}), length({right})))"


def percentage(numerator: str, denominator: str, decimals: int) -> str:
    """Build a percentage expression with exact half-away-from-zero rounding; 0 if the denominator is 0."""
    scaled_percentage = f"((abs({numerator}) * {200 * 10**decimals} + {denominator}) // (2 * {denominator}))"
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE (sign({numerator}) * {scaled_percentage})::DOUBLE / {10**decimals} END"


def survivors(
    source_sql: str,
    order_by: str = BEST_RECORD_ORDER,
    group: str = COMPANY_PARTITION_KEYS,
) -> str:
    """Build a query for the top-ranked record per group, plus all records missing both registration number and name."""
    return f"""
SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY {order_by}) = 1 OR {IS_KEY_MISSING}"""


def dedup_exact_sql(source_sql: str) -> str:
    """Build a query for the top-ranked record per registration number and name, plus all records missing either."""
    return f"""
SELECT {SOURCE_COLUMNS_SQL}, if(lacks_a_key, 1, count(*) OVER (PARTITION BY registration_number, entity_name)) AS group_rows
FROM (SELECT *, registration_number IS NULL OR entity_name IS NULL AS lacks_a_key FROM ({source_sql}))
QUALIFY row_number() OVER (PARTITION BY registration_number, entity_name ORDER BY {BEST_RECORD_ORDER}) = 1 OR lacks_a_key"""


def dedup_by_id_sql(source_sql: str) -> str:
    """Build a query for the exact-match survivors that share an ID with any company's top-ranked record."""
    return f"""
SELECT {SOURCE_COLUMNS_SQL} FROM ({dedup_exact_sql(source_sql)}) WHERE entity_id IN (SELECT entity_id FROM ({survivors(source_sql)}))"""


DEDUP_ENTITIES = survivors(CLEAN_ENTITIES)
DEDUP_EXACT_MATCH = dedup_exact_sql(CLEAN_ENTITIES)
DEDUP_BY_SURVIVING_IDS = dedup_by_id_sql(CLEAN_ENTITIES)
DEDUP_KEEP_LATEST = survivors(
    CLEAN_ENTITIES,
    f"last_update DESC NULLS LAST, {_TIEBREAK_ORDER}",
    "registration_number, entity_name",
)

DEDUP_KEEP_FIRST_LAST = f"""
SELECT 'first' AS keep_preference, * FROM ({survivors(CLEAN_ENTITIES, f"entity_id NULLS LAST, {BEST_RECORD_ORDER}")})
UNION ALL SELECT 'last', * FROM ({survivors(CLEAN_ENTITIES, f"entity_id DESC NULLS LAST, {BEST_RECORD_ORDER}")})"""

COMPLETENESS_SCORES = f"""
SELECT raw_entity_id AS entity_id, {each("coalesce(raw_{0} <> '', false)::INT", BUSINESS_COLUMNS, " + ")} AS raw_score,
    {COMPLETENESS} AS completeness_score, coalesce(length(entity_name), 0)::INT AS name_length
FROM ({CLEAN_WITH_RAW})"""

RANKED_RECORDS = f"""
SELECT *, {COMPANY_KEY}, {COMPLETENESS} AS score,
    if({IS_KEY_MISSING}, 1, row_number() OVER (PARTITION BY {COMPANY_PARTITION_KEYS} ORDER BY {BEST_RECORD_ORDER})) AS place
FROM ({CLEAN_ENTITIES})"""

RANK_DUPLICATES = f"""
SELECT {LABEL_COLUMNS_SQL},
    CASE WHEN registration_number IS NOT NULL AND entity_name IS NOT NULL
        THEN row_number() OVER (PARTITION BY registration_number, entity_name ORDER BY place) END AS rank_exact,
    CASE WHEN registration_number IS NOT NULL THEN place END AS rank_registration,
    CASE WHEN registration_number IS NULL AND entity_name IS NOT NULL THEN place END AS rank_name
FROM ({RANKED_RECORDS})"""

DEDUP_AUDIT_TRAIL = f"""
WITH placed AS ({RANKED_RECORDS})
SELECT r.entity_id, r.entity_name, r.registration_number, s.entity_id AS survivor_id,
    CASE WHEN r.key_kind = 'name' THEN 'name' WHEN r.entity_name = s.entity_name THEN 'exact'
        ELSE 'registration' END AS match_kind,
    CASE WHEN r.score <> s.score THEN 'completeness'
        WHEN r.last_update IS DISTINCT FROM s.last_update THEN 'last_update'
        WHEN length(r.entity_name) IS DISTINCT FROM length(s.entity_name) THEN 'name_length'
        WHEN r.entity_id IS DISTINCT FROM s.entity_id THEN 'entity_id'
        WHEN {each("r.{0} IS DISTINCT FROM s.{0}", SOURCE_COLUMNS, " OR ")} THEN 'other_columns'
        ELSE 'identical' END AS lost_on
FROM placed r JOIN placed s USING (key_kind, key_value) WHERE r.place > 1 AND s.place = 1"""

DEDUP_SUMMARY = f"""
WITH removed AS ({DEDUP_AUDIT_TRAIL})
SELECT count(*) AS original_records, count(*) FILTER (place = 1) AS final_records,
    {each("(SELECT count(*) FROM removed WHERE match_kind = '{0}') AS {0}_removed", ["exact", "registration", "name"])},
    {percentage("count(*) FILTER (place > 1)", "count(*)", 2)} AS dedup_rate, coalesce(max(place), 0) AS largest_group
FROM ({RANKED_RECORDS})"""

MERGE_GOLDEN_RECORDS = f"""
SELECT entity_id, {BUSINESS_COLUMNS_SQL}, group_rows, {COMPLETENESS} - best_score AS gaps_filled
FROM (
    SELECT max(entity_id) FILTER (place = 1) AS entity_id, count(*) AS group_rows, max(score) AS best_score,
        {each("arg_min({0}, place) FILTER ({0} IS NOT NULL) AS {0}", BUSINESS_COLUMNS)}
    FROM ({RANKED_RECORDS}) WHERE key_value IS NOT NULL GROUP BY key_kind, key_value)"""

_UNPIVOT_TEMPLATE = "SELECT key_kind, key_value, place, '{0}' AS column_name, {0}::VARCHAR AS value FROM placed"
DUPLICATE_FIELD_CONFLICTS = f"""
WITH placed AS ({RANKED_RECORDS}), counted AS (
    SELECT key_kind, key_value, column_name, value, count(*) AS n, min(place) AS best_place
    FROM ({each(_UNPIVOT_TEMPLATE, BUSINESS_COLUMNS, " UNION ALL ")})
    WHERE value IS NOT NULL AND key_value IS NOT NULL GROUP BY ALL)
SELECT key_kind, key_value, column_name, count(*) AS value_count,
    first(value ORDER BY n DESC, value) AS commonest_value, max(n) AS commonest_rows,
    max(value) FILTER (best_place = 1) AS kept_value
FROM counted GROUP BY key_kind, key_value, column_name HAVING count(*) > 1"""

FLAG_DOUBTFUL_MERGES = f"""
WITH placed AS ({RANKED_RECORDS}), names AS (
    SELECT registration_number, r.entity_name, s.entity_name AS survivor_name, count(*) AS row_count
    FROM placed r JOIN placed s USING (registration_number) WHERE s.place = 1 AND r.entity_name <> s.entity_name
    GROUP BY ALL)
SELECT registration_number, entity_name, survivor_name,
    {similarity(upper("entity_name"), upper("survivor_name"))} AS name_similarity, row_count
FROM names WHERE name_similarity < 0.625"""
