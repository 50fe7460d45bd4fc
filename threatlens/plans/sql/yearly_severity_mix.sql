WITH y AS (
    SELECT year(publish_date)::INTEGER AS year, count(*) AS total,
           count(*) FILTER (WHERE severity >= 9) AS critical,
           count(*) FILTER (WHERE severity >= 7 AND severity < 9) AS high
    FROM vulnerabilities WHERE year(publish_date) BETWEEN 2010 AND 2024 GROUP BY 1
)
SELECT year, 'Critical' AS class, critical::BIGINT AS cve_count FROM y
UNION ALL SELECT year, 'High', high::BIGINT FROM y
UNION ALL SELECT year, 'Medium / Low', greatest(total - critical - high, 0)::BIGINT FROM y
UNION ALL SELECT year, 'Total', total::BIGINT FROM y
