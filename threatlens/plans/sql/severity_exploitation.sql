WITH banded AS (
    SELECT v.cve_id,
           CASE WHEN severity >= 9.0 THEN 'Critical (9-10)'
                WHEN severity >= 7.0 THEN 'High (7-8.9)'
                WHEN severity >= 4.0 THEN 'Medium (4-6.9)'
                WHEN severity >= 0.1 THEN 'Low (0.1-3.9)'
                ELSE 'No Score' END AS severity_band,
           v.cve_id IN (SELECT cve_id FROM exploited_vulnerabilities) AS listed
    FROM vulnerabilities v
), counts AS (
    SELECT severity_band, count(*) AS total_cves, count(*) FILTER (WHERE listed) AS exploited_cves
    FROM banded GROUP BY 1
)
SELECT severity_band, total_cves::BIGINT AS total_cves, exploited_cves::BIGINT AS exploited_cves,
       round(100.0 * exploited_cves / total_cves, 2)::DOUBLE AS exploitation_rate_pct,
       round(100.0 - 100.0 * exploited_cves / total_cves, 2)::DOUBLE AS safe_rate_pct
FROM counts
