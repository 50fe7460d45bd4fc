WITH scores AS (
    SELECT (severity * 10)::BIGINT AS u, severity::DOUBLE AS s
    FROM vulnerabilities WHERE severity IS NOT NULL AND severity >= 0
), stats AS (
    SELECT min(u) AS lo, max(u) AS hi, count(*) AS n, avg(s) AS mean_severity FROM scores
), binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least((u - lo) * 30 // (hi - lo) + 1, 30) END AS bin
    FROM scores, stats
), counts AS (
    SELECT bin, count(*) AS c FROM binned GROUP BY bin
)
SELECT g.bin::INTEGER AS bin, (lo + (g.bin - 1) * (hi - lo) / 30.0) / 10.0 AS bin_start,
       (lo + g.bin * (hi - lo) / 30.0) / 10.0 AS bin_end, coalesce(c.c, 0)::BIGINT AS count,
       mean_severity::DOUBLE AS mean_severity
FROM range(1, 31) g(bin) CROSS JOIN stats LEFT JOIN counts c ON c.bin = g.bin
WHERE stats.n > 0
