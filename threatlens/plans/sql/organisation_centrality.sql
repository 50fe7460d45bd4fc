WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY organisation, industry ORDER BY id DESC) AS r
    FROM breaches WHERE industry IS NOT NULL AND industry <> 'Unknown'
), firsts AS (
    SELECT organisation, industry FROM (
        SELECT organisation, industry, row_number() OVER (PARTITION BY organisation ORDER BY id) AS r
        FROM breaches) WHERE r = 1
)
SELECT e.organisation, o.industry, count(*)::BIGINT AS breach_events,
       coalesce(sum(e.records_exposed), 0)::BIGINT AS total_records
FROM ranked e JOIN firsts o USING (organisation)
WHERE e.r = 1
GROUP BY e.organisation, o.industry
ORDER BY breach_events DESC, e.organisation
LIMIT 20
