SELECT k.vendor, k.product,
       count(DISTINCT k.cve_id)::BIGINT AS exploited_count,
       round(avg(v.severity::DOUBLE), 2)::DOUBLE AS avg_cvss,
       min(k.exploitation_date) AS first_seen,
       max(k.exploitation_date) AS last_seen
FROM exploited_vulnerabilities k LEFT JOIN vulnerabilities v ON k.cve_id = v.cve_id
WHERE k.product IS NOT NULL AND k.product NOT IN ('', 'Unknown')
GROUP BY k.vendor, k.product
HAVING count(DISTINCT k.cve_id) >= 2
ORDER BY exploited_count DESC, k.vendor NULLS FIRST, k.product NULLS FIRST
LIMIT 25
