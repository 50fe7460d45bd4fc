SELECT v.cve_id, v.severity::DOUBLE AS severity, v.vendor, TRUE AS is_exploited, 1::BIGINT AS exploits_degree
FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
WHERE k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL
ORDER BY v.cve_id
LIMIT 20
