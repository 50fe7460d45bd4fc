WITH c AS (
    SELECT year(publish_date)::INTEGER AS year,
           count(*)::BIGINT AS total_cves,
           count(*) FILTER (WHERE severity >= 9)::BIGINT AS critical_count,
           count(*) FILTER (WHERE severity >= 7 AND severity < 9)::BIGINT AS high_count,
           round(avg(severity::DOUBLE), 2)::DOUBLE AS avg_severity
    FROM vulnerabilities
    WHERE year(publish_date) BETWEEN 2010 AND 2024
    GROUP BY 1
), b AS (
    SELECT year(breach_date)::INTEGER AS year, count(*) AS n, sum(records_exposed) AS r
    FROM breaches
    WHERE year(breach_date) BETWEEN 2010 AND 2024
    GROUP BY 1
)
SELECT c.year, total_cves, critical_count, high_count, avg_severity,
       coalesce(b.n, 0)::BIGINT AS total_breaches,
       coalesce(b.r, 0)::BIGINT AS total_records_exposed
FROM c LEFT JOIN b USING (year)
