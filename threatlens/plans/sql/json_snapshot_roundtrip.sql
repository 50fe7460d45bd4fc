SELECT cve_id, severity, vendor, publish_date, modified_date, description FROM vulnerabilities
