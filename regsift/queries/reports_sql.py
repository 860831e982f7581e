"""DuckDB SQL equivalents of the reporting queries."""

from regsift.queries.cleansing_sql import CLEAN_UPDATES, CLEAN_WITH_RAW, each, trimmed
from regsift.queries.dedup_sql import (
    COMPANY_PARTITION_KEYS,
    IS_KEY_MISSING,
    LABEL_COLUMNS_SQL,
    RANKED_RECORDS,
    percentage,
)
from regsift.queries.migration_sql import MIGRATE_ENTITIES
from regsift.queries.validation_sql import (
    REJECTION_REASON_COUNTS,
    add_validation_flags_sql,
)
from regsift.schema import MONITORED_COLUMNS, SOURCE_COLUMNS


def utc_day(timestamp_expr: str) -> str:
    """Return a SQL expression for a timestamp's UTC date, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


_DISPOSITIONS = f"""
SELECT *, CASE WHEN place > 1 THEN 'duplicate' WHEN is_valid THEN 'loaded' ELSE 'rejected' END AS disposition
FROM ({add_validation_flags_sql(RANKED_RECORDS)})"""

RECORD_DISPOSITIONS = f"""
SELECT {LABEL_COLUMNS_SQL}, disposition, is_valid,
    NOT {IS_KEY_MISSING} AND bool_or(disposition = 'loaded') OVER (PARTITION BY {COMPANY_PARTITION_KEYS}) AS company_loaded
FROM ({_DISPOSITIONS})"""

RUN_SUMMARY = f"""
SELECT *, {percentage("valid_records", "total_records", 2)} AS success_rate
FROM (
    SELECT count(*) AS total_records, count(*) FILTER (disposition = 'loaded') AS valid_records,
        {each("count(*) FILTER (disposition = '{0}') AS {0}_records", ["rejected", "duplicate"])}
    FROM ({_DISPOSITIONS}))"""

QUALITY_BY_COUNTRY_AND_TYPE = f"""
SELECT CASE grouping(country_code, entity_type) WHEN 0 THEN 'country_type' WHEN 1 THEN 'country' ELSE 'all' END
    AS level, country_code, entity_type, count(*) AS total_records,
    {each("count(*) FILTER (disposition = '{0}') AS {0}_records", ["loaded", "rejected", "duplicate"])},
    avg(score) AS mean_completeness
FROM ({_DISPOSITIONS}) GROUP BY ROLLUP (country_code, entity_type)"""

_FILLED_COUNTS_TEMPLATE = " UNION ALL SELECT '{0}', (SELECT count(nullif({0}, '')) FROM legacy_entities), count({0}) FROM loaded"
COMPARE_BEFORE_AFTER = f"""
WITH loaded AS ({MIGRATE_ENTITIES}), counts(metric, before_count, after_count) AS (
    SELECT 'total_records', (SELECT count(*) FROM legacy_entities), count(*) FROM loaded
    {each(_FILLED_COUNTS_TEMPLATE, MONITORED_COLUMNS, "")})
SELECT *, after_count - before_count AS change,
    {percentage("after_count - before_count", "before_count", 1)} AS change_pct
FROM counts"""

_STANDARDIZATION_COUNTS = ", ".join(
    f"count(*) FILTER ({name} IS DISTINCT FROM {trimmed(f'raw_{name}')}) AS {name.replace('_', '')}_standardizations"
    for name in ("country_code", "state_code", "status", "industry")
)
QUALITY_REPORT = f"""
WITH compared AS ({COMPARE_BEFORE_AFTER}), fixes AS (
    SELECT {each("count(*) FILTER (trim(raw_{0}, ' ') = '')", SOURCE_COLUMNS, " + ")} AS null_handling_count,
        count(*) FILTER (incorporation_date IS NOT NULL OR last_update IS NOT NULL) AS date_format_fixes,
        {_STANDARDIZATION_COUNTS}
    FROM ({CLEAN_WITH_RAW}))
SELECT 'summary' AS section, metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({RUN_SUMMARY})) UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'fixes', metric, value FROM fixes UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'reasons', reason, record_count FROM ({REJECTION_REASON_COUNTS})
UNION ALL SELECT 'before', metric, before_count FROM compared
UNION ALL SELECT 'after', metric, after_count FROM compared"""

_DAILY_FILL_TEMPLATE = f"""
SELECT source_system, {utc_day("received_at")} AS received_day, '{{0}}' AS column_name, count(*) AS update_count,
    count({{0}}) AS filled
FROM updates GROUP BY 1, 2"""
DAILY_FILL_RATE_DRIFT = f"""
WITH updates AS ({CLEAN_UPDATES}), days AS ({each(_DAILY_FILL_TEMPLATE, MONITORED_COLUMNS, " UNION ALL ")})
SELECT d.source_system, d.received_day, d.column_name, d.update_count, d.filled / d.update_count AS fill_rate,
    sum(e.filled) / sum(e.update_count) AS baseline_rate
FROM days d LEFT JOIN days e ON e.source_system IS NOT DISTINCT FROM d.source_system AND e.column_name = d.column_name
    AND e.received_day BETWEEN d.received_day - 7 AND d.received_day - 1
GROUP BY ALL"""
