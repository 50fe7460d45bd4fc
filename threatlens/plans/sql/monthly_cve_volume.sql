SELECT date_trunc('month', publish_date)::DATE AS month,
       count(*)::BIGINT AS cve_count,
       count(*) FILTER (WHERE severity >= 9)::BIGINT AS critical_count,
       count(*) FILTER (WHERE severity >= 7 AND severity < 9)::BIGINT AS high_count
FROM vulnerabilities
WHERE publish_date >= DATE '2010-01-01'
GROUP BY 1
