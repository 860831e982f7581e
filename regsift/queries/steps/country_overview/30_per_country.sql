-- The stewards' workload in each country.
SELECT
    country_code,
    count(*) AS company_count,
    count_if(unreachable) AS unreachable_count,
    count_if(stale) AS stale_count
FROM upkeep
GROUP BY country_code
