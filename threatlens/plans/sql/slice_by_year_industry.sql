SELECT id, organisation, industry, breach_type, breach_date, records_exposed, state
FROM breaches
WHERE year(breach_date) BETWEEN 2015 AND 2020 AND industry IN ('Healthcare', 'Retail')
