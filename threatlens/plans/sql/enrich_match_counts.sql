SELECT count(*) FILTER (WHERE k.cve_id IS NOT NULL)::BIGINT AS matched,
       count(*) FILTER (WHERE k.cve_id IS NULL)::BIGINT AS unmatched
FROM vulnerabilities v LEFT JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
