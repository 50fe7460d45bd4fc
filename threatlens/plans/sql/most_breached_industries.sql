WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY organisation, industry ORDER BY id DESC) AS r,
           count(*) OVER (PARTITION BY organisation, industry) AS n
    FROM breaches WHERE industry IS NOT NULL AND industry <> 'Unknown'
)
SELECT industry, count(DISTINCT organisation)::BIGINT AS org_count, count(*)::BIGINT AS breach_events,
       sum(n)::BIGINT AS incidents, coalesce(sum(records_exposed), 0)::BIGINT AS total_records_exposed
FROM ranked WHERE r = 1 GROUP BY industry
