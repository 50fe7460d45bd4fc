SELECT k.vendor,
       count(DISTINCT k.cve_id)::BIGINT AS exploited_cves,
       count(DISTINCT k.product)::BIGINT AS products_affected,
       coalesce(round(avg(v.severity::DOUBLE), 2), 0)::DOUBLE AS avg_cvss_score,
       max(v.severity) AS highest_cvss,
       min(k.exploitation_date) AS first_exploited,
       max(k.exploitation_date) AS most_recent_exploit,
       count(DISTINCT year(k.exploitation_date))::INTEGER AS years_active
FROM exploited_vulnerabilities k LEFT JOIN vulnerabilities v ON k.cve_id = v.cve_id
WHERE k.vendor IS NOT NULL AND k.vendor NOT IN ('', 'Unknown')
GROUP BY k.vendor
HAVING count(DISTINCT k.cve_id) >= 3
ORDER BY exploited_cves DESC, k.vendor
LIMIT 20
