SELECT k.vendor, count(DISTINCT v.cve_id)::BIGINT AS exploited_cve_count, avg(v.severity::DOUBLE) AS avg_severity,
       count(DISTINCT CASE WHEN k.product IS NULL OR k.product = '' THEN 'Unknown' ELSE k.product END)::BIGINT
           AS distinct_products_affected
FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
WHERE k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL
GROUP BY k.vendor
ORDER BY exploited_cve_count DESC, k.vendor
LIMIT 15
