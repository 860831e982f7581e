"""DuckDB SQL equivalents of the mapping queries."""

from regsift.queries.cleansing_sql import each, trimmed, upper
from regsift.queries.dedup_sql import similarity

_FIELDS = ["entity_type", "country", "state", "status", "industry"]

_VALID_VALUE_MAPPINGS = f"""
SELECT field_name, {upper(trimmed("source_value"))} AS lookup_key, trim(target_value, ' ') AS target
FROM value_mappings WHERE list_contains({_FIELDS}, field_name) AND lookup_key IS NOT NULL AND target IS NOT NULL"""

_VALID_NAME_MAPPINGS = f"""
SELECT 'entity_name' AS field_name, {upper(trimmed("old_name"))} AS lookup_key, {trimmed("new_name")} AS target
FROM name_mappings WHERE lookup_key IS NOT NULL AND target IS NOT NULL"""

_DEDUPED_VALUE_MAPPINGS = f"SELECT field_name, lookup_key, min(target) AS target FROM ({_VALID_VALUE_MAPPINGS}) GROUP BY ALL"
_DEDUPED_NAME_MAPPINGS = f"SELECT lookup_key, min(target) AS target FROM ({_VALID_NAME_MAPPINGS}) GROUP BY ALL"


def _map_column_sql(field: str, column: str) -> str:
    lookup_sql = f"SELECT target FROM winners WHERE field_name = '{field}' AND lookup_key = {upper(trimmed(f'r.{field}'))}"
    return trimmed(f"coalesce(({lookup_sql}), r.{column})") + f" AS {column}"


APPLY_VALUE_MAPPINGS = f"""
WITH winners AS ({_DEDUPED_VALUE_MAPPINGS})
SELECT entity_id, {_map_column_sql("entity_type", "entity_type")}, {_map_column_sql("country", "country_code")},
    {_map_column_sql("state", "state_code")}, {_map_column_sql("status", "status")}, {_map_column_sql("industry", "industry")}
FROM legacy_entities r"""

APPLY_NAME_MAPPINGS = f"""
SELECT entity_id, source_name, coalesce(target, source_name) AS entity_name, target IS NOT NULL AS mapped
FROM (SELECT entity_id, {trimmed("entity_name")} AS source_name FROM legacy_entities)
LEFT JOIN ({_DEDUPED_NAME_MAPPINGS}) ON lookup_key = {upper("source_name")}"""

RESOLVE_NAME_MAPPING_CHAINS = f"""
WITH RECURSIVE winners AS ({_DEDUPED_NAME_MAPPINGS}), walk AS (
    SELECT lookup_key AS name_key, target, [lookup_key] AS visited FROM winners
    UNION ALL
    SELECT name_key, winners.target, list_append(visited, lookup_key)
    FROM walk JOIN winners ON lookup_key = {upper("walk.target")} WHERE NOT list_contains(visited, lookup_key)
), ends AS (
    SELECT *, list_contains(visited, {upper("target")}) AND visited[-1] <> {upper("target")} AS cyclic
    FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY name_key))
SELECT name_key, if(cyclic, NULL, target) AS final_name, if(cyclic, NULL, len(visited))::INT AS hops, cyclic
FROM ends"""

MAPPING_CONFLICTS = f"""
SELECT field_name, lookup_key, count(*) AS entry_count, count(DISTINCT target) AS target_count,
    min(target) AS winning_target
FROM ({_VALID_VALUE_MAPPINGS} UNION ALL {_VALID_NAME_MAPPINGS}) GROUP BY field_name, lookup_key HAVING target_count > 1"""

_UNPIVOT_TEMPLATE = (
    "SELECT '{0}' AS field_name, "
    + upper(trimmed("{0}"))
    + " AS value FROM legacy_entities"
)
UNMAPPED_VALUES = f"""
SELECT * FROM (
    SELECT field_name, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share
    FROM ({each(_UNPIVOT_TEMPLATE, _FIELDS, " UNION ALL ")}) WHERE value IS NOT NULL GROUP BY field_name, value) v
ANTI JOIN ({_VALID_VALUE_MAPPINGS}) e ON e.field_name = v.field_name AND e.lookup_key = v.value"""

SUGGEST_VALUE_MAPPINGS = f"""
SELECT field_name, value, lookup_key AS nearest_key, nullif(target, '') AS suggested_target, similarity
FROM (
    SELECT *, {similarity("value", "lookup_key")} AS similarity
    FROM ({UNMAPPED_VALUES}) LEFT JOIN ({_DEDUPED_VALUE_MAPPINGS}) USING (field_name))
QUALIFY row_number() OVER (PARTITION BY field_name, value ORDER BY similarity DESC, lookup_key) = 1"""
