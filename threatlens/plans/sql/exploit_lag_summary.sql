WITH lags AS (
    SELECT (k.exploitation_date - v.publish_date)::INTEGER AS d
    FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
    WHERE k.exploitation_date - v.publish_date >= 0
)
SELECT count(d)::BIGINT AS count,
       round(avg(d), 1)::DOUBLE AS mean_days,
       round(median(d::DOUBLE), 1)::DOUBLE AS median_days,
       min(d)::INTEGER AS min_days,
       max(d)::INTEGER AS max_days,
       round(100.0 * count(*) FILTER (WHERE d <= 7) / count(d), 1)::DOUBLE AS pct_within_7,
       round(100.0 * count(*) FILTER (WHERE d <= 30) / count(d), 1)::DOUBLE AS pct_within_30,
       round(100.0 * count(*) FILTER (WHERE d <= 90) / count(d), 1)::DOUBLE AS pct_within_90
FROM lags
HAVING count(d) > 0
