SELECT industry,
       count(*)::INTEGER AS breach_count,
       coalesce(sum(records_exposed), 0)::BIGINT AS total_records,
       coalesce(round(avg(records_exposed)), 0)::BIGINT AS avg_records_breach,
       coalesce(max(records_exposed), 0)::BIGINT AS max_records,
       min(year(breach_date))::INTEGER AS first_breach_year,
       max(year(breach_date))::INTEGER AS last_breach_year,
       (SELECT round(avg(severity::DOUBLE), 1) FROM vulnerabilities)::DECIMAL(4,1) AS avg_severity
FROM breaches
WHERE industry IS NOT NULL AND industry <> 'Unknown'
GROUP BY industry
