"""DuckDB SQL equivalents of the validation jobs."""

from regsift.queries.cleansing_sql import (
    BUSINESS_COLUMNS_SQL,
    CLEAN_ENTITIES,
    CLEAN_UPDATES,
    each,
    trimmed,
)
from regsift.queries.dedup_sql import (
    COMPANY_KEY,
    DEDUP_ENTITIES,
    LABEL_COLUMNS_SQL,
    survivors,
)
from regsift.schema import LENGTH_LIMITS, SOURCE_COLUMNS

WITHIN_LENGTH_LIMITS = (
    "("
    + " AND ".join(
        f"coalesce(length({name}), 0) <= {limit}"
        for name, limit in LENGTH_LIMITS.items()
    )
    + ")"
)

REJECTION_REASONS = """nullif(concat_ws('; ',
    if(valid_required_fields IS FALSE, 'Missing required fields', NULL),
    if(valid_entity_type IS FALSE, 'Invalid entity type', NULL),
    if(valid_status IS FALSE, 'Invalid status value', NULL),
    if(valid_field_lengths IS FALSE, 'Field length exceeded', NULL)), '')"""

FAILURE_COUNTS = """count(*) FILTER (NOT valid_required_fields) AS missing_required_count,
    count(*) FILTER (NOT valid_entity_type) AS invalid_entity_type_count,
    count(*) FILTER (NOT valid_status) AS invalid_status_count,
    count(*) FILTER (NOT valid_field_lengths) AS field_length_exceeded_count"""


def add_validation_flags_sql(source_sql: str) -> str:
    """Build SQL that adds the four validation flags and ``is_valid`` to the source query."""
    return f"""
SELECT *, (valid_required_fields AND valid_entity_type AND valid_status AND valid_field_lengths) IS TRUE AS is_valid
FROM (
    SELECT *,
        {trimmed("entity_name")} || {trimmed("entity_type")} IS NOT NULL AS valid_required_fields,
        entity_type IN ('Company', 'Partnership', 'Trust', 'Nonprofit') AS valid_entity_type,
        coalesce(status IN ('Active', 'Inactive', 'Pending'), true) AS valid_status,
        CASE WHEN NOT {WITHIN_LENGTH_LIMITS} THEN false WHEN entity_name IS NOT NULL THEN true END AS valid_field_lengths
    FROM ({source_sql}))"""


FLAG_VALIDATION_RULES = add_validation_flags_sql(CLEAN_ENTITIES)
VALIDATED_SURVIVORS = add_validation_flags_sql(DEDUP_ENTITIES)
VALIDATED_UPDATES = add_validation_flags_sql(CLEAN_UPDATES)

QUARANTINE_REJECTED_RECORDS = f"""
SELECT entity_id, {BUSINESS_COLUMNS_SQL}, {REJECTION_REASONS} AS rejection_reasons FROM ({VALIDATED_SURVIVORS}) WHERE NOT is_valid"""

FLAG_CROSS_FIELD_RULES = f"""
SELECT {LABEL_COLUMNS_SQL}, valid_date_logic, valid_country_state,
    is_valid AND valid_date_logic AND valid_country_state AS is_valid,
    nullif(concat_ws('; ', {REJECTION_REASONS}, if(valid_date_logic, NULL, 'Date logic error'),
        if(valid_country_state, NULL, 'Country-State inconsistency')), '') AS rejection_reasons
FROM (
    SELECT *, (incorporation_date > last_update) IS NOT TRUE AS valid_date_logic,
        NOT (state_code IS NOT NULL AND country_code IS NULL) AS valid_country_state
    FROM ({VALIDATED_SURVIVORS}))"""

REJECTION_STATS = f"""
SELECT count(*) AS total_records, count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS invalid_count, {FAILURE_COUNTS}
FROM ({VALIDATED_SURVIVORS})"""

REJECTION_REASON_COUNTS = f"""
SELECT reason, count(*) AS record_count, count(*) FILTER (reason = rejection_reasons) AS only_reason_count,
    (row_number() OVER (ORDER BY count(*) DESC, reason))::INT AS position
FROM (SELECT rejection_reasons, unnest(split(rejection_reasons, '; ')) AS reason FROM ({QUARANTINE_REJECTED_RECORDS}))
GROUP BY reason"""

_RULES = f"""
SELECT *, NOT (list_contains({list(SOURCE_COLUMNS)}, field_name) AND (rule_kind = 'required'
    OR rule_kind = 'allowed' AND allowed_values IS NOT NULL
    OR rule_kind = 'max_length' AND max_length IS NOT NULL)) AS skipped
FROM quality_rules"""

_UNPIVOT_TEMPLATE = "SELECT row_no, entity_id, entity_name, '{0}' AS field_name, {0}::VARCHAR AS value FROM numbered"
VALIDATE_WITH_RULE_SETS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({CLEAN_ENTITIES}))
SELECT entity_id, entity_name, rule_set, list(rule_id ORDER BY rule_id) AS failed_rules
FROM ({each(_UNPIVOT_TEMPLATE, SOURCE_COLUMNS, " UNION ALL ")}) JOIN ({_RULES}) USING (field_name)
WHERE NOT skipped AND CASE rule_kind
    WHEN 'required' THEN value IS NULL
    WHEN 'allowed' THEN value IS NOT NULL AND list_contains(allowed_values, value) IS NOT TRUE
    ELSE length(value) > max_length END
GROUP BY row_no, entity_id, entity_name, rule_set"""

RULE_FAILURE_RATES = f"""
SELECT rule_id, rule_set, skipped, count(failures) AS failed_rows, count(*) FILTER (failures = 1) AS sole_failures,
    count(failures) / (SELECT greatest(count(*), 1) FROM legacy_entities) AS failure_rate
FROM ({_RULES})
LEFT JOIN (SELECT unnest(failed_rules) AS rule_id, len(failed_rules) AS failures FROM ({VALIDATE_WITH_RULE_SETS}))
    USING (rule_id)
GROUP BY rule_id, rule_set, skipped"""

RESCUE_LOST_COMPANIES = f"""
WITH lost AS (SELECT {COMPANY_KEY}, entity_id AS rejected_id, rejection_reasons FROM ({QUARANTINE_REJECTED_RECORDS})),
best_valid AS (SELECT *, {COMPANY_KEY} FROM ({survivors(f"FROM ({FLAG_VALIDATION_RULES}) WHERE is_valid")}))
SELECT entity_id, {BUSINESS_COLUMNS_SQL}, rejected_id, rejection_reasons FROM lost JOIN best_valid USING (key_kind, key_value)"""
