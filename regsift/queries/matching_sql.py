"""DuckDB SQL equivalents of the matching queries. These compare all pairs, so they only suit small tables."""

from regsift.queries.cleansing_sql import (
    CLEAN_ENTITIES,
    SOURCE_COLUMNS_SQL,
    trimmed,
    upper,
)
from regsift.queries.dedup_sql import BEST_RECORD_ORDER, LABEL_COLUMNS_SQL, distance


def _add_match_keys_sql(records_sql: str) -> str:
    return f"""
SELECT *, {upper(trimmed("entity_name"))} AS name,
    CASE WHEN regexp_matches(registration_number, '[1-9]') THEN {upper(trimmed("registration_number"))} END AS number
FROM ({records_sql})"""


def _add_edit_distances_sql(pairs_sql: str) -> str:
    return f"""
SELECT *, {distance("left_name", "right_name")} AS name_edits,
    {distance("left_number", "right_number")} AS number_edits,
    greatest(length(left_name), length(right_name), 1) AS name_length,
    greatest(length(left_number), length(right_number), 1) AS number_length
FROM ({pairs_sql})"""


def _fuzzy_join_sql(left: str, right: str, condition: str) -> str:
    """Build a fuzzy join query on name and registration number.

    Pairs whose numbers differ by more than 25% cannot match, so filtering them first avoids most name comparisons.
    """
    candidates_sql = f"""
SELECT l.number AS left_number, l.name AS left_name, r.number AS right_number, r.name AS right_name
FROM {left} l JOIN {right} r ON {condition}
WHERE 4 * (levenshtein(l.number, r.number) - strlen(l.number || r.number) + length(l.number || r.number))
    <= greatest(length(l.number), length(r.number))"""
    return f"""
WITH candidates AS MATERIALIZED ({candidates_sql})
SELECT left_number, left_name, right_number, right_name, 1 - name_edits / name_length AS name_similarity,
    1 - number_edits / number_length AS number_similarity, 0.4 * name_similarity + 0.6 * number_similarity AS score
FROM ({_add_edit_distances_sql("FROM candidates")})
WHERE 8 * name_edits * number_length + 12 * number_edits * name_length <= 3 * name_length * number_length"""


def _connected_components_sql(nodes: str, edges: str) -> str:
    return f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}), reach AS (
    SELECT node, node AS other FROM {nodes} UNION SELECT node, b FROM reach JOIN links ON a = other)
SELECT node, min(other) AS smallest FROM reach GROUP BY node"""


_DISTINCT_MATCH_KEYS = f"""
SELECT number, name, count(*) AS records FROM ({_add_match_keys_sql(CLEAN_ENTITIES)})
WHERE number || name IS NOT NULL GROUP BY ALL"""

FUZZY_MATCH_PAIRS = f"""
WITH spellings AS MATERIALIZED ({_DISTINCT_MATCH_KEYS})
FROM ({_fuzzy_join_sql("spellings", "spellings", "l.number <= r.number AND (l.number < r.number OR l.name < r.name)")})"""

FUZZY_MATCH_GROUPS = f"""
WITH nodes AS (SELECT [number, name] AS node, records FROM ({_DISTINCT_MATCH_KEYS})),
edges AS MATERIALIZED (SELECT [left_number, left_name] AS a, [right_number, right_name] AS b FROM ({FUZZY_MATCH_PAIRS}))
SELECT node[1] AS registration_number, node[2] AS entity_name, smallest[1] AS group_number, smallest[2] AS group_name,
    count(*) OVER (PARTITION BY smallest) AS group_spellings,
    (sum(records) OVER (PARTITION BY smallest))::BIGINT AS group_rows
FROM nodes JOIN ({_connected_components_sql("nodes", "edges")}) USING (node)"""

DEDUP_FUZZY = f"""
WITH keyed AS (
    SELECT r.*, CASE
        WHEN g.group_number IS NOT NULL THEN ['group', g.group_number, g.group_name]
        WHEN number IS NOT NULL THEN ['number', r.registration_number]
        WHEN name IS NOT NULL THEN ['name', r.entity_name]
        ELSE ['alone', (row_number() OVER ())::VARCHAR] END AS company
    FROM ({_add_match_keys_sql(CLEAN_ENTITIES)}) r
    LEFT JOIN ({FUZZY_MATCH_GROUPS}) g ON g.registration_number = number AND g.entity_name = name)
SELECT {SOURCE_COLUMNS_SQL}, count(*) OVER (PARTITION BY company) AS group_rows
FROM keyed QUALIFY row_number() OVER (PARTITION BY company ORDER BY {BEST_RECORD_ORDER}) = 1"""

SIMILAR_UNREGISTERED_NAMES = f"""
WITH names AS MATERIALIZED (
    SELECT DISTINCT name, length(name) AS size, strlen(name) - length(name) AS extra_bytes
    FROM ({_add_match_keys_sql(CLEAN_ENTITIES)}) WHERE registration_number IS NULL
), candidates AS MATERIALIZED (
    SELECT l.name AS left_name, r.name AS right_name, greatest(l.size, r.size) AS longer
    FROM names l JOIN names r ON l.name < r.name
    WHERE CASE WHEN 20 * abs(l.size - r.size) <= 3 * longer
        THEN 20 * (levenshtein(l.name, r.name) - l.extra_bytes - r.extra_bytes) <= 3 * longer END)
SELECT left_name, right_name, 1 - edits / longer AS similarity
FROM (SELECT *, {distance("left_name", "right_name")} AS edits FROM candidates) WHERE 20 * edits <= 3 * longer"""

MATCH_UPDATES_TO_LOADED = f"""
WITH updates AS MATERIALIZED (SELECT DISTINCT update_id, number, name FROM ({_add_match_keys_sql("FROM entity_updates")})),
known AS MATERIALIZED (
    SELECT number, name, min(entity_id) AS loaded_id FROM ({_add_match_keys_sql("FROM loaded_entities")}) GROUP BY ALL),
matches AS ({_fuzzy_join_sql("(SELECT DISTINCT number, name FROM updates)", "known", "l.name || r.name IS NOT NULL")})
SELECT update_id, loaded_id, score
FROM updates u LEFT JOIN matches ON left_number = u.number AND left_name = u.name
LEFT JOIN known k ON right_number = k.number AND right_name = k.name
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY score::DECIMAL(15, 12) DESC, loaded_id) = 1"""

LINK_RECORDS_BY_SHARED_KEYS = f"""
WITH tagged AS (
    SELECT {LABEL_COLUMNS_SQL}, 'N:' || name AS a, 'R:' || number AS b, coalesce(a, b) AS node FROM ({_add_match_keys_sql(CLEAN_ENTITIES)})),
edges AS (SELECT a, b FROM tagged WHERE a || b IS NOT NULL)
SELECT {LABEL_COLUMNS_SQL}, smallest AS cluster_tag, count(*) OVER (PARTITION BY smallest) AS cluster_rows
FROM tagged JOIN ({_connected_components_sql("tagged", "edges")}) USING (node)"""

SUGGEST_REGISTRATION_NUMBERS = f"""
SELECT name AS name_key, any_value(number) AS suggested_number, count(*) - count(number) AS rows_lacking,
    count(number) AS rows_with
FROM ({_add_match_keys_sql(CLEAN_ENTITIES)}) WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT number) = 1 AND rows_lacking > 0"""

_LABELED_PAIRS = f"""
WITH best AS ({_add_match_keys_sql(CLEAN_ENTITIES)} QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY {BEST_RECORD_ORDER}) = 1)
SELECT is_match, l.number AS left_number, l.name AS left_name, r.number AS right_number, r.name AS right_name
FROM reviewed_pairs JOIN best l ON l.entity_id = left_entity_id JOIN best r ON r.entity_id = right_entity_id"""

TUNE_MATCH_THRESHOLD = f"""
WITH pairs AS MATERIALIZED ({_add_edit_distances_sql(_LABELED_PAIRS)}), judged AS (
    SELECT weight, threshold, is_match,
        weight * coalesce(name_length - name_edits, 0) * number_length
        + (100 - weight) * coalesce(number_length - number_edits, 0) * name_length
        >= threshold * name_length * number_length AS predicted
    FROM (SELECT weight, unnest(range(50, 96, 5)) AS threshold FROM range(0, 101, 10) AS weights(weight))
    LEFT JOIN pairs ON true
), counted AS (
    SELECT weight::INT AS name_weight_pct, threshold::INT AS threshold_pct,
        count(*) FILTER (predicted AND is_match) AS true_positives,
        count(*) FILTER (predicted AND NOT is_match) AS false_positives,
        count(*) FILTER (NOT predicted AND is_match) AS false_negatives
    FROM judged GROUP BY weight, threshold)
SELECT *, 2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1 FROM counted"""
