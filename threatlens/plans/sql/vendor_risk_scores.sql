WITH m AS (
    SELECT v.cve_id, v.vendor, v.severity::DOUBLE AS severity, k.vendor AS kev_vendor,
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
    SELECT DISTINCT f.kev_vendor AS vendor, f.product, r.organisation
    FROM firsts f JOIN ranked r ON lower(f.vendor) = r.m AND r.r <= 10
    WHERE f.vendor IS NOT NULL
), fan AS (
    SELECT vendor, product, count(*) AS n FROM affects GROUP BY 1, 2
), weighted AS (
    SELECT m.kev_vendor AS vendor, m.cve_id, m.severity, greatest(coalesce(fan.n, 0), 1) AS w
    FROM m LEFT JOIN fan ON fan.vendor = m.kev_vendor AND fan.product = m.product
), per_vendor AS (
    SELECT vendor, count(DISTINCT cve_id) AS exploited_cves,
           coalesce(sum(severity * w) FILTER (WHERE severity IS NOT NULL)
                    / sum(w) FILTER (WHERE severity IS NOT NULL), 0.0) AS avg_severity
    FROM weighted GROUP BY vendor
), reached AS (
    SELECT vendor, count(DISTINCT organisation) AS affected_orgs FROM affects GROUP BY vendor
), kept AS (
    SELECT p.vendor, p.exploited_cves, p.avg_severity, coalesce(r.affected_orgs, 0) AS affected_orgs
    FROM per_vendor p LEFT JOIN reached r ON p.vendor = r.vendor
    ORDER BY p.exploited_cves DESC, p.vendor LIMIT 20
), scaled AS (
    SELECT *,
           CASE WHEN max(exploited_cves) OVER () = min(exploited_cves) OVER () THEN 0.0
                ELSE (exploited_cves - min(exploited_cves) OVER ())::DOUBLE
                     / (max(exploited_cves) OVER () - min(exploited_cves) OVER ()) END AS cves_norm,
           CASE WHEN max(avg_severity) OVER () = min(avg_severity) OVER () THEN 0.0
                ELSE (avg_severity - min(avg_severity) OVER ())
                     / (max(avg_severity) OVER () - min(avg_severity) OVER ()) END AS severity_norm,
           CASE WHEN max(affected_orgs) OVER () = min(affected_orgs) OVER () THEN 0.0
                ELSE (affected_orgs - min(affected_orgs) OVER ())::DOUBLE
                     / (max(affected_orgs) OVER () - min(affected_orgs) OVER ()) END AS orgs_norm
    FROM kept
)
SELECT vendor, exploited_cves::BIGINT AS exploited_cves, avg_severity::DOUBLE AS avg_severity,
       affected_orgs::BIGINT AS affected_orgs, cves_norm, severity_norm, orgs_norm,
       round(0.5 * cves_norm + 0.3 * severity_norm + 0.2 * orgs_norm, 4) AS composite_risk_score
FROM scaled
