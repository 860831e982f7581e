"""DuckDB SQL equivalents of the migration queries."""

from regsift.queries.cleansing_sql import BUSINESS_COLUMNS_SQL, cleanse_sql, each
from regsift.queries.dedup_sql import survivors, dedup_by_id_sql
from regsift.queries.exports_sql import READ_CSV_EXPORTS
from regsift.queries.validation_sql import (
    WITHIN_LENGTH_LIMITS,
    REJECTION_REASONS,
    VALIDATED_SURVIVORS,
    add_validation_flags_sql,
)
from regsift.schema import SOURCE_COLUMNS

MIGRATE_ENTITIES = (
    f"SELECT {BUSINESS_COLUMNS_SQL} FROM ({VALIDATED_SURVIVORS}) WHERE is_valid"
)

MIGRATE_CSV_EXPORTS = f"SELECT {BUSINESS_COLUMNS_SQL} FROM ({add_validation_flags_sql(survivors(cleanse_sql(f'({READ_CSV_EXPORTS})')))}) WHERE is_valid"

MIGRATE_WITHOUT_CLEANSING = f"SELECT {BUSINESS_COLUMNS_SQL} FROM ({add_validation_flags_sql(survivors('FROM legacy_entities'))}) WHERE is_valid"

MIGRATE_ENTITIES_COMPAT = f"""
SELECT {BUSINESS_COLUMNS_SQL}, {WITHIN_LENGTH_LIMITS} AS fits_target
FROM ({add_validation_flags_sql(dedup_by_id_sql(cleanse_sql("legacy_entities", keep_empty_industry=True)))})
WHERE valid_required_fields AND valid_entity_type AND valid_status AND length(entity_name) <= 150"""

COMPARE_WITH_COMPAT_LOAD = f"""
SELECT {BUSINESS_COLUMNS_SQL}, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
FROM (
    SELECT {BUSINESS_COLUMNS_SQL}, true AS is_old FROM ({MIGRATE_ENTITIES_COMPAT})
    UNION ALL SELECT *, false FROM ({MIGRATE_ENTITIES}))
GROUP BY {BUSINESS_COLUMNS_SQL} HAVING old_rows <> new_rows"""

RESUME_INTERRUPTED_MIGRATION = f"""
SELECT if(is_valid, 'target', 'quarantine') AS destination, {BUSINESS_COLUMNS_SQL}, {REJECTION_REASONS} AS rejection_reasons
FROM ({VALIDATED_SURVIVORS})"""

WRITE_AUDIT_COPY = f"SELECT {each('{0}::VARCHAR AS {0}', SOURCE_COLUMNS)}, is_valid FROM ({VALIDATED_SURVIVORS})"
