WITH d AS (
    SELECT coalesce(k.exploitation_date IS NOT NULL, FALSE) AS hit,
           CASE WHEN k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL THEN 1 ELSE 0 END AS deg
    FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
)
SELECT avg(deg) FILTER (WHERE hit)::DOUBLE AS exploited_mean_degree,
       avg(deg) FILTER (WHERE NOT hit)::DOUBLE AS other_mean_degree
FROM d
HAVING count(*) FILTER (WHERE hit) > 0 AND count(*) FILTER (WHERE NOT hit) > 0
