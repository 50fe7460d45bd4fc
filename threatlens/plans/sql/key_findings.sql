WITH impact AS (
    SELECT industry, count(*) AS breach_count, coalesce(sum(records_exposed), 0) AS total_records_exposed
    FROM breaches
    WHERE breach_date IS NOT NULL AND industry IS NOT NULL AND industry <> 'Unknown'
    GROUP BY industry
), c AS (
    SELECT year(publish_date) AS year, count(*) AS total_cves FROM vulnerabilities
    WHERE year(publish_date) BETWEEN 2010 AND 2024 GROUP BY 1
), b AS (
    SELECT year(breach_date) AS year, count(*) AS n FROM breaches
    WHERE year(breach_date) BETWEEN 2010 AND 2024 GROUP BY 1
), landscape AS (
    SELECT c.year, c.total_cves, coalesce(b.n, 0) AS total_breaches FROM c LEFT JOIN b USING (year)
), banded AS (
    SELECT CASE WHEN severity >= 9.0 THEN 'Critical (9-10)'
                WHEN severity >= 7.0 THEN 'High (7-8.9)'
                WHEN severity >= 4.0 THEN 'Medium (4-6.9)'
                WHEN severity >= 0.1 THEN 'Low (0.1-3.9)'
                ELSE 'No Score' END AS severity_band,
           cve_id IN (SELECT cve_id FROM exploited_vulnerabilities) AS listed
    FROM vulnerabilities
), bands AS (
    SELECT severity_band, round(100.0 * count(*) FILTER (WHERE listed) / count(*), 2) AS rate
    FROM banded GROUP BY 1
), vendors AS (
    SELECT k.vendor, count(DISTINCT k.cve_id) AS exploited_cves
    FROM exploited_vulnerabilities k LEFT JOIN vulnerabilities v ON k.cve_id = v.cve_id
    WHERE k.vendor IS NOT NULL AND k.vendor NOT IN ('', 'Unknown')
    GROUP BY k.vendor
    HAVING count(DISTINCT k.cve_id) >= 3
    ORDER BY exploited_cves DESC, k.vendor
    LIMIT 20
), candidates AS (
    SELECT 'sector_by_breaches' AS finding, industry AS leader, breach_count::DOUBLE AS value FROM impact
    UNION ALL SELECT 'sector_by_records', industry, total_records_exposed::DOUBLE FROM impact
    UNION ALL SELECT 'year_by_cves', year::VARCHAR, total_cves::DOUBLE FROM landscape
    UNION ALL SELECT 'year_by_breaches', year::VARCHAR, total_breaches::DOUBLE FROM landscape
    UNION ALL SELECT 'band_by_exploitation', severity_band, rate::DOUBLE FROM bands
    UNION ALL SELECT 'vendor_by_exploits', vendor, exploited_cves::DOUBLE FROM vendors
)
SELECT finding, leader, value FROM (
    SELECT *, row_number() OVER (PARTITION BY finding ORDER BY value DESC, leader) AS r FROM candidates)
WHERE r = 1
