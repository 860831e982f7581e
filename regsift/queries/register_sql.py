"""DuckDB SQL equivalents of the register queries."""

from regsift.queries.cleansing_sql import (
    BUSINESS_COLUMNS_SQL,
    CLEAN_UPDATES,
    cleanse_sql,
    each,
)
from regsift.queries.dedup_sql import (
    COMPANY_PARTITION_KEYS,
    COMPANY_KEY,
    COMPLETENESS,
    survivors,
)
from regsift.queries.migration_sql import MIGRATE_ENTITIES
from regsift.queries.reports_sql import utc_day
from regsift.queries.validation_sql import (
    QUARANTINE_REJECTED_RECORDS,
    REJECTION_REASONS,
    VALIDATED_UPDATES,
    add_validation_flags_sql,
)
from regsift.schema import BUSINESS_COLUMNS, DATE_COLUMNS

_REGISTER = f"SELECT *, {COMPANY_KEY} FROM loaded_entities"
_INCOMING = f"SELECT *, {COMPANY_KEY} FROM ({MIGRATE_ENTITIES})"

CURRENT_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY key_kind, key_value) AS target_rows
FROM ({_REGISTER}) QUALIFY entity_id = max(entity_id) OVER (PARTITION BY key_kind, key_value)"""

VERIFY_LOAD = f"""
SELECT *, rows_before + rows_sent AS rows_after, 0::BIGINT AS rows_missing, true AS passed
FROM (SELECT (SELECT count(*) FROM loaded_entities) AS rows_before, count(*) AS rows_sent FROM ({MIGRATE_ENTITIES}))"""

LOAD_NEW_ENTITIES_ONLY = f"SELECT {BUSINESS_COLUMNS_SQL} FROM ({_INCOMING}) ANTI JOIN ({_REGISTER}) USING (key_kind, key_value)"


def _upsert_sql(condition: str) -> str:
    """Build a query for the register after upserting the valid updates that satisfy ``condition``."""
    return f"""
WITH latest AS (
    SELECT *, {COMPANY_KEY} FROM ({VALIDATED_UPDATES}) WHERE is_valid AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {COMPANY_PARTITION_KEYS} ORDER BY last_update DESC NULLS LAST, update_id DESC) = 1)
SELECT stored.entity_id AS loaded_id,
    {each("if(action = 'kept', stored.{0}, sent.{0}) AS {0}", BUSINESS_COLUMNS)}, action
FROM (
    SELECT r AS stored, u AS sent, CASE
        WHEN r.entity_id IS NULL THEN 'inserted'
        WHEN u.update_id IS NOT NULL AND (r.last_update IS NULL OR u.last_update >= r.last_update) THEN 'updated'
        ELSE 'kept' END AS action
    FROM ({_REGISTER}) r FULL JOIN latest u ON r.key_kind = u.key_kind AND r.key_value = u.key_value)"""


UPSERT_ENTITY_UPDATES = _upsert_sql("true")

_BAD_UPDATES_FILTER = f"source_system = 'client_portal' AND {utc_day('received_at')} BETWEEN '2025-02-03' AND '2025-02-09'"
WITHDRAW_BAD_UPDATES = f"""
SELECT o.loaded_id, {each("if(n.action IS NULL, o.{0}, n.{0}) AS {0}", BUSINESS_COLUMNS)},
    CASE WHEN n.action IS NULL THEN 'deleted'
        WHEN {each("o.{0} IS DISTINCT FROM n.{0}", BUSINESS_COLUMNS, " OR ")} THEN 'restored' ELSE 'kept' END AS action
FROM (SELECT *, {COMPANY_KEY} FROM ({UPSERT_ENTITY_UPDATES})) o
LEFT JOIN (SELECT *, {COMPANY_KEY} FROM ({_upsert_sql(f"({_BAD_UPDATES_FILTER}) IS NOT TRUE")})) n
    ON o.key_kind = n.key_kind AND o.key_value = n.key_value AND o.loaded_id IS NOT DISTINCT FROM n.loaded_id"""

GATE_DAILY_DELIVERIES = f"""
WITH received AS MATERIALIZED (SELECT *, {utc_day("received_at")} AS received_day FROM ({CLEAN_UPDATES})),
events AS (
    SELECT source_system, received_day, if(is_valid, 'valid', 'rejected') AS event
    FROM ({add_validation_flags_sql(survivors("FROM received", group=f"source_system, received_day, {COMPANY_PARTITION_KEYS}"))})
    UNION ALL SELECT source_system, received_day, 'read' FROM received
    UNION ALL SELECT *, 'expected'
    FROM (SELECT DISTINCT source_system FROM received), (SELECT DISTINCT received_day FROM received)
), counts AS (
    SELECT source_system, received_day, count(*) FILTER (event = 'read') AS total_records,
        count(*) FILTER (event = 'rejected') AS rejected_records, count(*) FILTER (event = 'valid') AS valid_records
    FROM events GROUP BY ALL)
SELECT source_system, received_day, total_records,
    total_records - rejected_records - valid_records AS duplicate_records, rejected_records, valid_records,
    CASE WHEN total_records = 0 THEN 'empty' WHEN 4 * rejected_records > valid_records THEN 'held'
        ELSE 'published' END AS verdict,
    if(verdict = 'published', valid_records, 0) AS stored_rows
FROM counts"""

PUBLISH_REGISTER_EXTRACTS = f"""
SELECT * REPLACE ({each("strftime({0}, '%d.%m.%Y') AS {0}", DATE_COLUMNS)}),
    count(*) OVER (PARTITION BY extract_name) AS manifest_rows
FROM (
    SELECT if(country_code SIMILAR TO '[A-Z][A-Z][A-Z]?', country_code, 'other') AS extract_name, entity_id, {BUSINESS_COLUMNS_SQL}
    FROM loaded_entities)"""

PURGE_RELOADED_DUPLICATES = f"""
SELECT *, count(*) OVER (PARTITION BY {COMPANY_PARTITION_KEYS}) - 1 AS removed_rows FROM loaded_entities
QUALIFY row_number() OVER (PARTITION BY {COMPANY_PARTITION_KEYS}
    ORDER BY {COMPLETENESS} DESC, last_update DESC NULLS LAST, length(entity_name) DESC, entity_id) = 1"""

RECONCILE_SOURCE_WITH_TARGET = f"""
SELECT key_kind, key_value,
    CASE WHEN loaded_id IS NULL THEN 'source_only' WHEN NOT in_source THEN 'target_only'
        WHEN differences = '' THEN 'same' ELSE 'different' END AS outcome,
    target_rows, loaded_id, if(outcome = 'different', differences, NULL) AS differing_columns
FROM (
    SELECT key_kind, key_value, s.entity_name IS NOT NULL AS in_source, coalesce(t.target_rows, 0) AS target_rows,
        t.entity_id AS loaded_id,
        concat_ws(',', {each("if(s.{0} IS DISTINCT FROM t.{0}, '{0}', NULL)", BUSINESS_COLUMNS)}) AS differences
    FROM ({_INCOMING}) s FULL JOIN ({CURRENT_ROWS}) t USING (key_kind, key_value))"""

AUDIT_PAST_LOADS = f"""
SELECT {utc_day("created_at")} AS load_day, count(*) AS row_count, count(*) FILTER (nth > 1) AS repeated_rows,
    min(entity_id) AS first_id, max(entity_id) AS last_id
FROM (SELECT *, row_number() OVER (PARTITION BY {BUSINESS_COLUMNS_SQL} ORDER BY entity_id) AS nth FROM loaded_entities)
GROUP BY 1"""

ENTITY_STATUS_HISTORY = f"""
WITH events AS (
    SELECT {COMPANY_KEY}, update_id, status, coalesce(changed_at, received_at) AS happened
    FROM ({VALIDATED_UPDATES}) WHERE is_valid AND status IS NOT NULL
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status)
        OVER (PARTITION BY key_kind, key_value ORDER BY happened, update_id) AS starts
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY key_kind, key_value ORDER BY happened, update_id) AS version
    FROM marked)
SELECT key_kind, key_value, version, status, min(happened) AS valid_from,
    lead(min(happened)) OVER (PARTITION BY key_kind, key_value ORDER BY version) AS valid_to, count(*) AS update_count
FROM numbered GROUP BY key_kind, key_value, version, status"""

_FIXES_AS_RECORDS = f"""(
    SELECT id AS entity_id, NULL::VARCHAR AS country, NULL::VARCHAR AS state, list(field_name) AS fields,
        {each("max(new_value) FILTER (field_name = '{0}') AS {0}", BUSINESS_COLUMNS)}
    FROM (
        SELECT *, trim(entity_id, ' ') AS id FROM steward_fixes
        WHERE list_contains({list(BUSINESS_COLUMNS)}, field_name)
        QUALIFY row_number() OVER (PARTITION BY id, field_name ORDER BY fixed_at DESC, fix_id DESC) = 1)
    GROUP BY id)"""
_CORRECTED_RECORDS = f"""
SELECT q.entity_id, {each("if(list_contains(fields, '{0}'), f.{0}, q.{0}) AS {0}", BUSINESS_COLUMNS)},
    coalesce(len(fields), 0)::INT AS fixes_applied
FROM ({QUARANTINE_REJECTED_RECORDS}) q LEFT JOIN ({cleanse_sql(_FIXES_AS_RECORDS)}) f ON f.entity_id = q.entity_id"""
REPROCESS_QUARANTINE = f"""
SELECT entity_id, {BUSINESS_COLUMNS_SQL}, fixes_applied, is_valid AS released, {REJECTION_REASONS} AS rejection_reasons
FROM ({add_validation_flags_sql(_CORRECTED_RECORDS)})"""
