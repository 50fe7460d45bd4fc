SELECT 'Vulnerability: ' || v.cve_id AS src,
       'Software: ' || k.vendor || '::' || CASE WHEN k.product IS NULL OR k.product = '' THEN 'Unknown' ELSE k.product END AS dst,
       'EXPLOITS' AS type,
       (k.exploitation_date - v.publish_date)::INTEGER AS days_to_exploit,
       k.exploitation_date
FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
WHERE k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL
