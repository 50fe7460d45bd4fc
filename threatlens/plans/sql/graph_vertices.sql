SELECT 'Vulnerability: ' || v.cve_id AS id, 'Vulnerability' AS label, v.cve_id AS key,
       v.severity::DOUBLE AS severity, v.publish_date, v.vendor, k.exploitation_date IS NOT NULL AS is_exploited,
       NULL::VARCHAR AS product, NULL::VARCHAR AS industry, NULL::VARCHAR AS state
FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
UNION ALL
SELECT DISTINCT 'Software: ' || k.vendor || '::' || p, 'Software', k.vendor || '::' || p,
       NULL, NULL, k.vendor, NULL, p, NULL, NULL
FROM (SELECT k.*, CASE WHEN k.product IS NULL OR k.product = '' THEN 'Unknown' ELSE k.product END AS p
      FROM exploited_vulnerabilities k JOIN vulnerabilities v ON v.cve_id = k.cve_id
      WHERE k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL) k
UNION ALL
SELECT DISTINCT 'Industry: ' || industry, 'Industry', industry, NULL, NULL, NULL, NULL, NULL, industry, NULL
FROM breaches WHERE industry IS NOT NULL AND industry <> 'Unknown'
UNION ALL
SELECT 'Organization: ' || organisation, 'Organization', organisation, NULL, NULL, NULL, NULL, NULL,
       industry, state
FROM (SELECT *, row_number() OVER (PARTITION BY organisation ORDER BY id) AS r FROM breaches) WHERE r = 1
