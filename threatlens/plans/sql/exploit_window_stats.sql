WITH m AS (
    SELECT (k.exploitation_date - v.publish_date)::INTEGER AS d
    FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
)
SELECT CASE WHEN d IS NULL THEN 'Unknown (missing dates)'
            WHEN d < 0 THEN 'Negative (zero-day / embargoed)'
            WHEN d <= 7 THEN '0-7 days (immediate)'
            WHEN d <= 30 THEN '8-30 days (fast)'
            WHEN d <= 90 THEN '31-90 days (moderate)'
            WHEN d <= 365 THEN '91-365 days (slow)'
            ELSE 'Over 1 year (very slow)' END AS exploit_window,
       count(d)::BIGINT AS count,
       avg(d)::DOUBLE AS avg_days
FROM m GROUP BY 1
