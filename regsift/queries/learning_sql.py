"""DuckDB reference query for applying reviewer verdicts. The model-based jobs have no fixed expected results."""

from regsift.queries.cleansing_sql import CLEAN_ENTITIES
from regsift.queries.dedup_sql import (
    BEST_RECORD_ORDER,
    COMPANY_KEY,
    DEDUP_ENTITIES,
    IS_KEY_MISSING,
)

APPLY_REVIEWER_VERDICTS = f"""
WITH RECURSIVE companies AS MATERIALIZED (
    SELECT {COMPANY_KEY}, row_number() OVER (ORDER BY {BEST_RECORD_ORDER}) AS node FROM ({DEDUP_ENTITIES}) WHERE NOT {IS_KEY_MISSING}
), ids AS MATERIALIZED (
    SELECT entity_id, node
    FROM (
        SELECT entity_id, {COMPANY_KEY} FROM ({CLEAN_ENTITIES})
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY {BEST_RECORD_ORDER}) = 1)
    JOIN companies USING (key_kind, key_value) WHERE key_kind = 'name' OR regexp_matches(key_value, '[1-9]')
), verdicts AS MATERIALIZED (
    SELECT l.node AS a, r.node AS b, is_match
    FROM reviewed_pairs JOIN ids l ON l.entity_id = left_entity_id JOIN ids r ON r.entity_id = right_entity_id
    WHERE l.node <> r.node
), links AS MATERIALIZED (
    SELECT a, b FROM verdicts WHERE is_match UNION SELECT b, a FROM verdicts WHERE is_match
), reach AS (
    SELECT node, node AS other FROM companies UNION SELECT node, b FROM reach JOIN links ON a = other
), clusters AS MATERIALIZED (
    SELECT node, min(other) AS best, count(*) AS cluster_companies FROM reach GROUP BY node
), disputed AS (
    SELECT l.best FROM verdicts JOIN clusters l ON l.node = a JOIN clusters r ON r.node = b
    WHERE NOT is_match AND l.best = r.best
), decided AS (
    SELECT *, CASE WHEN cluster_companies = 1 THEN 'alone' WHEN best IN (FROM disputed) THEN 'disputed'
        ELSE 'merged' END AS outcome
    FROM companies JOIN clusters USING (node))
SELECT d.key_kind, d.key_value, outcome, cluster_companies, k.key_kind AS kept_kind, k.key_value AS kept_value
FROM decided d JOIN companies k ON k.node = if(outcome = 'merged', best, d.node)"""
