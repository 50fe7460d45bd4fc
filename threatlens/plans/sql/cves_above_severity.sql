SELECT cve_id, severity, vendor, publish_date
FROM vulnerabilities
WHERE severity IS NOT NULL AND severity >= 7.0
