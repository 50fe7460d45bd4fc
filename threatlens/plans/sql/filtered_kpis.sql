SELECT (SELECT count(*) FROM vulnerabilities)::BIGINT AS total_cves,
       (SELECT count(*) FROM exploited_vulnerabilities)::BIGINT AS total_exploited,
       count(*)::BIGINT AS total_breaches,
       coalesce(sum(records_exposed), 0)::BIGINT AS total_records
FROM breaches
WHERE year(breach_date) BETWEEN 2005 AND 2024
