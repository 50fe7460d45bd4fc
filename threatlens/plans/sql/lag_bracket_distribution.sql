WITH t AS (
    SELECT (k.exploitation_date - v.publish_date)::INTEGER AS d,
           CASE WHEN k.exploitation_date - v.publish_date <= 7 THEN 'Within a week'
                WHEN k.exploitation_date - v.publish_date <= 30 THEN 'Within a month'
                WHEN k.exploitation_date - v.publish_date <= 90 THEN '1-3 months'
                WHEN k.exploitation_date - v.publish_date <= 365 THEN '3-12 months'
                ELSE 'Over a year' END AS time_bracket
    FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
    WHERE v.publish_date IS NOT NULL AND k.exploitation_date IS NOT NULL
      AND k.exploitation_date >= v.publish_date
), per AS (
    SELECT time_bracket, count(*) AS n, quantile_cont(d, 0.25)::DOUBLE AS q1,
           quantile_cont(d, 0.5)::DOUBLE AS median, quantile_cont(d, 0.75)::DOUBLE AS q3
    FROM t GROUP BY time_bracket
)
SELECT p.time_bracket,
       CASE p.time_bracket WHEN 'Within a week' THEN 1 WHEN 'Within a month' THEN 2 WHEN '1-3 months' THEN 3
                           WHEN '3-12 months' THEN 4 ELSE 5 END AS bracket_rank,
       p.n::BIGINT AS count, (100.0 * p.n / (SELECT count(*) FROM t))::DOUBLE AS share_pct,
       p.q1, p.median, p.q3,
       (SELECT count(*) FROM t WHERE t.time_bracket = p.time_bracket
          AND (t.d < p.q1 - 1.5 * (p.q3 - p.q1) OR t.d > p.q3 + 1.5 * (p.q3 - p.q1)))::BIGINT AS outliers
FROM per p
