SELECT id,
       CASE WHEN industry IN ('Unknown', 'unknown', 'Unkn') THEN 'All Others'
            WHEN industry = 'Bsr' THEN 'Business / Services' ELSE industry END AS industry_label,
       CASE WHEN breach_type IN ('Unknown', 'unknown', 'Unkn', 'UNKN') THEN 'All Others'
            ELSE breach_type END AS breach_type_label
FROM breaches
