WITH lags AS (
    SELECT (k.exploitation_date - v.publish_date)::INTEGER AS d
    FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
    WHERE v.publish_date IS NOT NULL AND k.exploitation_date IS NOT NULL
      AND k.exploitation_date >= v.publish_date
)
SELECT count(*)::BIGINT AS total_matched,
       round(avg(d))::BIGINT AS avg_days,
       round_even(quantile_cont(d, 0.5), 0)::INTEGER AS median_days,
       min(d)::INTEGER AS fastest_days,
       max(d)::INTEGER AS slowest_days,
       count(*) FILTER (WHERE d <= 7)::BIGINT AS within_7_days,
       count(*) FILTER (WHERE d <= 30)::BIGINT AS within_30_days,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE d <= 30) / count(*), 1) END::DOUBLE
           AS pct_within_30
FROM lags
