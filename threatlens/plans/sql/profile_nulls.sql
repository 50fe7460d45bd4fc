WITH t AS (
    SELECT 'vulnerabilities' AS table_name, c.column_name, (SELECT count(*) FROM vulnerabilities) AS row_count,
           CASE c.column_name
               WHEN 'cve_id' THEN (SELECT count(*) FROM vulnerabilities WHERE cve_id IS NULL)
               WHEN 'severity' THEN (SELECT count(*) FROM vulnerabilities WHERE severity IS NULL)
               WHEN 'vendor' THEN (SELECT count(*) FROM vulnerabilities WHERE vendor IS NULL)
               WHEN 'publish_date' THEN (SELECT count(*) FROM vulnerabilities WHERE publish_date IS NULL)
               WHEN 'modified_date' THEN (SELECT count(*) FROM vulnerabilities WHERE modified_date IS NULL)
               WHEN 'description' THEN (SELECT count(*) FROM vulnerabilities WHERE description IS NULL)
           END AS null_count
    FROM (SELECT unnest(['cve_id', 'severity', 'vendor', 'publish_date', 'modified_date', 'description'])
          AS column_name) c
    UNION ALL
    SELECT 'exploited_vulnerabilities', c.column_name, (SELECT count(*) FROM exploited_vulnerabilities),
           CASE c.column_name
               WHEN 'cve_id' THEN (SELECT count(*) FROM exploited_vulnerabilities WHERE cve_id IS NULL)
               WHEN 'vendor' THEN (SELECT count(*) FROM exploited_vulnerabilities WHERE vendor IS NULL)
               WHEN 'product' THEN (SELECT count(*) FROM exploited_vulnerabilities WHERE product IS NULL)
               WHEN 'vulnerability_name' THEN (SELECT count(*) FROM exploited_vulnerabilities WHERE vulnerability_name IS NULL)
               WHEN 'exploitation_date' THEN (SELECT count(*) FROM exploited_vulnerabilities WHERE exploitation_date IS NULL)
               WHEN 'required_action' THEN (SELECT count(*) FROM exploited_vulnerabilities WHERE required_action IS NULL)
           END
    FROM (SELECT unnest(['cve_id', 'vendor', 'product', 'vulnerability_name', 'exploitation_date',
                         'required_action']) AS column_name) c
    UNION ALL
    SELECT 'breaches', c.column_name, (SELECT count(*) FROM breaches),
           CASE c.column_name
               WHEN 'id' THEN (SELECT count(*) FROM breaches WHERE id IS NULL)
               WHEN 'organisation' THEN (SELECT count(*) FROM breaches WHERE organisation IS NULL)
               WHEN 'industry' THEN (SELECT count(*) FROM breaches WHERE industry IS NULL)
               WHEN 'breach_type' THEN (SELECT count(*) FROM breaches WHERE breach_type IS NULL)
               WHEN 'breach_date' THEN (SELECT count(*) FROM breaches WHERE breach_date IS NULL)
               WHEN 'records_exposed' THEN (SELECT count(*) FROM breaches WHERE records_exposed IS NULL)
               WHEN 'state' THEN (SELECT count(*) FROM breaches WHERE state IS NULL)
           END
    FROM (SELECT unnest(['id', 'organisation', 'industry', 'breach_type', 'breach_date', 'records_exposed',
                         'state']) AS column_name) c
)
SELECT table_name, column_name, row_count::BIGINT AS row_count, null_count::BIGINT AS null_count,
       CASE WHEN row_count = 0 THEN 0.0 ELSE 100.0 * null_count / row_count END::DOUBLE AS null_pct
FROM t
