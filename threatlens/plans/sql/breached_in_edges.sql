WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY organisation, industry ORDER BY id DESC) AS r,
           count(*) OVER (PARTITION BY organisation, industry) AS n
    FROM breaches WHERE industry IS NOT NULL AND industry <> 'Unknown'
)
SELECT 'Organization: ' || organisation AS src, 'Industry: ' || industry AS dst, 'BREACHED_IN' AS type,
       breach_date, records_exposed, n::BIGINT AS incident_count
FROM ranked WHERE r = 1
