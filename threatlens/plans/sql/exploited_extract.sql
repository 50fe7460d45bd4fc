SELECT v.cve_id, v.severity, v.vendor, v.publish_date, v.description,
       k.vendor AS kev_vendor, k.product, k.vulnerability_name, k.exploitation_date,
       k.required_action, TRUE AS is_exploited,
       (k.exploitation_date - v.publish_date)::INTEGER AS time_to_exploit_days,
       CASE WHEN k.exploitation_date - v.publish_date IS NULL THEN 'Unknown (missing dates)'
            WHEN k.exploitation_date - v.publish_date < 0 THEN 'Negative (zero-day / embargoed)'
            WHEN k.exploitation_date - v.publish_date <= 7 THEN '0-7 days (immediate)'
            WHEN k.exploitation_date - v.publish_date <= 30 THEN '8-30 days (fast)'
            WHEN k.exploitation_date - v.publish_date <= 90 THEN '31-90 days (moderate)'
            WHEN k.exploitation_date - v.publish_date <= 365 THEN '91-365 days (slow)'
            ELSE 'Over 1 year (very slow)' END AS exploit_window
FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
WHERE k.exploitation_date IS NOT NULL
