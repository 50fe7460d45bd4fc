SELECT v.cve_id, v.severity, v.vendor, v.publish_date, v.description,
       k.vendor AS kev_vendor, k.product, k.vulnerability_name, k.exploitation_date,
       k.required_action, k.exploitation_date IS NOT NULL AS is_exploited
FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
