-- What keeps each of them from being contacted or trusted.
-- default stale_before = 2023-01-01
SELECT
    country_code,
    contact_email IS NULL AS unreachable,
    last_update IS NULL OR last_update < :stale_before AS stale
FROM companies
