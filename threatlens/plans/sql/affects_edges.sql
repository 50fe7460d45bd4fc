WITH m AS (
    SELECT v.cve_id, v.vendor, k.vendor AS kev_vendor,
           CASE WHEN k.product IS NULL OR k.product = '' THEN 'Unknown' ELSE k.product END AS product
    FROM vulnerabilities v JOIN exploited_vulnerabilities k ON v.cve_id = k.cve_id
    WHERE k.exploitation_date IS NOT NULL AND k.vendor IS NOT NULL
), firsts AS (
    SELECT kev_vendor, product, vendor FROM (
        SELECT *, row_number() OVER (PARTITION BY kev_vendor ORDER BY cve_id) AS r FROM m) WHERE r = 1
), orgs AS (
    SELECT organisation, industry, id AS first_id FROM (
        SELECT organisation, industry, id, row_number() OVER (PARTITION BY organisation ORDER BY id) AS r
        FROM breaches) WHERE r = 1
), ranked AS (
    SELECT organisation, lower(industry) AS m,
           row_number() OVER (PARTITION BY lower(industry) ORDER BY first_id) AS r
    FROM orgs WHERE industry IS NOT NULL
)
SELECT DISTINCT 'Software: ' || f.kev_vendor || '::' || f.product AS src,
       'Organization: ' || r.organisation AS dst, 'AFFECTS' AS type
FROM firsts f JOIN ranked r ON lower(f.vendor) = r.m AND r.r <= 10
WHERE f.vendor IS NOT NULL
