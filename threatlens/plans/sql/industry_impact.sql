SELECT industry,
       count(*)::BIGINT AS breach_count,
       coalesce(sum(records_exposed), 0)::BIGINT AS total_records_exposed,
       coalesce(round(avg(records_exposed)), 0)::BIGINT AS avg_per_breach,
       max(records_exposed)::BIGINT AS worst_single_breach,
       count(DISTINCT organisation)::BIGINT AS organisations_hit,
       min(year(breach_date))::INTEGER AS first_breach_year,
       max(year(breach_date))::INTEGER AS latest_breach_year
FROM breaches
WHERE breach_date IS NOT NULL AND industry IS NOT NULL AND industry <> 'Unknown'
GROUP BY industry
