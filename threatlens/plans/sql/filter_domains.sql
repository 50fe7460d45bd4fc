SELECT coalesce((SELECT min(year(breach_date)) FROM breaches), 2005)::INTEGER AS min_year,
       coalesce((SELECT max(year(breach_date)) FROM breaches), 2024)::INTEGER AS max_year,
       coalesce((SELECT list(DISTINCT industry ORDER BY industry) FROM breaches
                 WHERE industry IS NOT NULL AND industry <> 'Unknown'), []) AS industries,
       coalesce((SELECT min(severity) FROM vulnerabilities)::DOUBLE, 0) AS min_severity,
       coalesce((SELECT max(severity) FROM vulnerabilities)::DOUBLE, 10) AS max_severity
