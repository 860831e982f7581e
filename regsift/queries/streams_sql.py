"""DuckDB SQL equivalents of the streaming jobs' final results."""

from regsift.queries.cleansing_sql import (
    BUSINESS_COLUMNS_SQL,
    SOURCE_COLUMNS_SQL,
    cleanse_sql,
    each,
)
from regsift.queries.dedup_sql import (
    BEST_RECORD_ORDER,
    COMPANY_KEY,
    IS_KEY_MISSING,
    survivors,
)
from regsift.queries.exports_sql import READ_CSV_EXPORTS
from regsift.queries.register_sql import CURRENT_ROWS
from regsift.queries.reports_sql import utc_day
from regsift.queries.validation_sql import (
    FAILURE_COUNTS,
    REJECTION_REASONS,
    VALIDATED_UPDATES,
    add_validation_flags_sql,
)
from regsift.schema import BUSINESS_COLUMNS

STREAM_CSV_EXPORTS = f"""
SELECT file_name, count(*) AS record_count, count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS rejected_count, count(*) FILTER (malformed) AS malformed_count
FROM ({add_validation_flags_sql(cleanse_sql(f"({READ_CSV_EXPORTS})"))}) GROUP BY file_name"""

STREAM_VALIDATE_AND_ROUTE = f"""
SELECT update_id, if(is_valid, 'staging', 'quarantine') AS destination, entity_id, {BUSINESS_COLUMNS_SQL},
    {REJECTION_REASONS} AS rejection_reasons
FROM ({VALIDATED_UPDATES})"""

STREAM_BEST_RECORD_UPSERT = f"""
SELECT update_id, {SOURCE_COLUMNS_SQL}, is_valid FROM ({survivors(VALIDATED_UPDATES, f"{BEST_RECORD_ORDER}, update_id")})
WHERE NOT {IS_KEY_MISSING}"""

STREAM_DROP_RESENT_RECORDS = f"SELECT DISTINCT source_system, changed_at, {SOURCE_COLUMNS_SQL} FROM entity_updates"

STREAM_QUALITY_WINDOWS = f"""
SELECT source_system, {utc_day("coalesce(changed_at, received_at)")} AS change_day, count(*) AS update_count,
    count(*) FILTER (NOT is_valid) AS rejected_count, {FAILURE_COUNTS},
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_count
FROM ({VALIDATED_UPDATES}) GROUP BY 1, 2"""

STREAM_CLASSIFY_AGAINST_LOADED = f"""
SELECT update_id, r.entity_id AS loaded_id, CASE
    WHEN NOT is_valid THEN 'rejected'
    WHEN r.entity_id IS NULL THEN 'new'
    WHEN {each("u.{0} IS NOT DISTINCT FROM r.{0}", BUSINESS_COLUMNS[:-1], " AND ")} THEN 'unchanged'
    WHEN r.last_update IS NOT NULL AND (u.last_update IS NULL OR u.last_update < r.last_update) THEN 'stale'
    ELSE 'changed' END AS verdict
FROM (SELECT *, {COMPANY_KEY} FROM ({VALIDATED_UPDATES})) u LEFT JOIN ({CURRENT_ROWS}) r USING (key_kind, key_value)"""
