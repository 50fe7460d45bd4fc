SELECT v.cve_id, v.vendor, v.severity, v.publish_date, k.exploitation_date,
       (k.exploitation_date - v.publish_date)::INTEGER AS days_to_exploit,
       CASE WHEN k.exploitation_date - v.publish_date <= 7 THEN 'Within a week'
            WHEN k.exploitation_date - v.publish_date <= 30 THEN 'Within a month'
            WHEN k.exploitation_date - v.publish_date <= 90 THEN '1-3 months'
            WHEN k.exploitation_date - v.publish_date <= 365 THEN '3-12 months'
            ELSE 'Over a year' END AS time_bracket
FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
WHERE v.publish_date IS NOT NULL AND k.exploitation_date IS NOT NULL
  AND k.exploitation_date >= v.publish_date
