-- Per country, the records with one status that were updated recently.
-- default updated_since = 2024-01-01
SELECT country_code, count(*) AS entity_count, max(last_update) AS latest_update
FROM IDENTIFIER(:relation)
WHERE status = :wanted_status AND last_update >= :updated_since
GROUP BY country_code
