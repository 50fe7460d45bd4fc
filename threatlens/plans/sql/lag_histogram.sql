WITH lags AS (
    SELECT (k.exploitation_date - v.publish_date)::BIGINT AS d
    FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
    WHERE v.publish_date IS NOT NULL AND k.exploitation_date IS NOT NULL
      AND k.exploitation_date >= v.publish_date AND k.exploitation_date - v.publish_date <= 1500
), stats AS (
    SELECT min(d) AS lo, max(d) AS hi, count(*) AS n, avg(d)::DOUBLE AS mean_days,
           quantile_cont(d, 0.5)::DOUBLE AS median_days
    FROM lags
), binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least((d - lo) * 50 // (hi - lo) + 1, 50) END AS bin
    FROM lags, stats
), counts AS (
    SELECT bin, count(*) AS c FROM binned GROUP BY bin
)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / 50.0 AS bin_start,
       lo + g.bin * (hi - lo) / 50.0 AS bin_end, coalesce(c.c, 0)::BIGINT AS count, mean_days, median_days
FROM range(1, 51) g(bin) CROSS JOIN stats LEFT JOIN counts c ON c.bin = g.bin
WHERE stats.n > 0
