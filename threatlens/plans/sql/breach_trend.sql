WITH b AS (
    SELECT year(breach_date)::INTEGER AS year, industry, records_exposed
    FROM breaches WHERE year(breach_date) BETWEEN 2005 AND 2024
)
SELECT year, industry, 'industry' AS level, count(*)::BIGINT AS breach_count,
       coalesce(sum(records_exposed), 0)::BIGINT AS records_exposed
FROM b GROUP BY year, industry
UNION ALL
SELECT year, NULL AS industry, 'total' AS level, count(*)::BIGINT,
       coalesce(sum(records_exposed), 0)::BIGINT
FROM b GROUP BY year
