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
), affects AS (
    SELECT DISTINCT f.kev_vendor AS vendor, r.organisation
    FROM firsts f JOIN ranked r ON lower(f.vendor) = r.m AND r.r <= 10
    WHERE f.vendor IS NOT NULL
), breached AS (
    SELECT DISTINCT organisation, industry FROM breaches WHERE industry IS NOT NULL AND industry <> 'Unknown'
), paths AS (
    SELECT DISTINCT b.industry, a.vendor AS item FROM affects a JOIN breached b ON a.organisation = b.organisation
), fallback AS (
    SELECT DISTINCT b.industry, o.industry AS item
    FROM breached b JOIN orgs o ON b.organisation = o.organisation
    WHERE o.industry IS NOT NULL
), sets AS (
    SELECT * FROM paths
    UNION ALL
    SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM paths)
), sizes AS (
    SELECT industry, count(*) AS n FROM sets GROUP BY industry
), shared AS (
    SELECT x.industry AS industry_a, y.industry AS industry_b, count(*) AS s
    FROM sets x JOIN sets y ON x.item = y.item GROUP BY 1, 2
)
SELECT a.industry AS industry_a, b.industry AS industry_b,
       (coalesce(sh.s, 0)::DOUBLE / (a.n + b.n - coalesce(sh.s, 0))) AS jaccard
FROM sizes a CROSS JOIN sizes b
LEFT JOIN shared sh ON sh.industry_a = a.industry AND sh.industry_b = b.industry
WHERE (SELECT count(*) FROM sizes) >= 2
