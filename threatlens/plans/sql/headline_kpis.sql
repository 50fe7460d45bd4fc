SELECT (SELECT count(*) FROM vulnerabilities)::BIGINT AS total_cves,
       (SELECT count(*) FROM vulnerabilities
         WHERE cve_id IN (SELECT cve_id FROM exploited_vulnerabilities))::BIGINT AS total_exploited,
       count(*)::BIGINT AS total_breaches,
       coalesce(sum(records_exposed), 0)::BIGINT AS total_records
FROM breaches
WHERE breach_date IS NOT NULL AND industry IS NOT NULL AND industry <> 'Unknown'
