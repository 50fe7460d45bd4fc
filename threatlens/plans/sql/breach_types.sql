SELECT breach_type,
       count(*)::BIGINT AS incidents,
       coalesce(sum(records_exposed), 0)::BIGINT AS total_records,
       count(DISTINCT industry)::BIGINT AS industries_affected
FROM breaches
WHERE breach_type IS NOT NULL AND breach_type <> ''
GROUP BY breach_type
