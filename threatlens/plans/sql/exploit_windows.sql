WITH m AS (
    SELECT v.cve_id, v.severity, v.vendor, v.publish_date, v.description,
           k.vendor AS kev_vendor, k.product, k.vulnerability_name, k.exploitation_date,
           k.required_action, k.exploitation_date IS NOT NULL AS is_exploited,
           (k.exploitation_date - v.publish_date)::INTEGER AS time_to_exploit_days
    FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
)
SELECT *,
       CASE WHEN time_to_exploit_days IS NULL THEN 'Unknown (missing dates)'
            WHEN time_to_exploit_days < 0 THEN 'Negative (zero-day / embargoed)'
            WHEN time_to_exploit_days <= 7 THEN '0-7 days (immediate)'
            WHEN time_to_exploit_days <= 30 THEN '8-30 days (fast)'
            WHEN time_to_exploit_days <= 90 THEN '31-90 days (moderate)'
            WHEN time_to_exploit_days <= 365 THEN '91-365 days (slow)'
            ELSE 'Over 1 year (very slow)' END AS exploit_window
FROM m
