"""DuckDB SQL equivalents of the sample SQL steps."""

from regsift.queries.cleansing_sql import CLEAN_ENTITIES
from regsift.queries.migration_sql import MIGRATE_ENTITIES

RECENTLY_ACTIVE_BY_COUNTRY = f"""
SELECT country_code, count(*) AS entity_count, max(last_update) AS latest_update
FROM ({CLEAN_ENTITIES}) WHERE status = 'Active' AND last_update >= DATE '2024-01-01' GROUP BY country_code"""

UPKEEP_BY_COUNTRY = f"""
SELECT country_code, count(*) AS company_count, count(*) - count(contact_email) AS unreachable_count,
    count(*) - count(*) FILTER (last_update >= DATE '2023-01-01') AS stale_count
FROM ({MIGRATE_ENTITIES}) WHERE status = 'Active' GROUP BY country_code"""
