WITH d AS (
    SELECT v.cve_id, v.severity::DOUBLE AS severity, v.vendor, k.exploitation_date IS NOT NULL AS is_exploited,
           (CASE WHEN k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL THEN 1 ELSE 0 END)::BIGINT
               AS exploits_degree
    FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
)
SELECT * FROM d ORDER BY exploits_degree DESC, cve_id LIMIT 30
