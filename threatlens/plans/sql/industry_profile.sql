SELECT industry,
       count(*)::BIGINT AS breach_count,
       coalesce(sum(records_exposed), 0)::BIGINT AS total_records,
       round(avg(records_exposed))::BIGINT AS avg_per_breach,
       max(records_exposed)::BIGINT AS biggest_breach,
       count(DISTINCT organisation)::BIGINT AS unique_orgs,
       min(year(breach_date))::INTEGER AS from_year,
       max(year(breach_date))::INTEGER AS to_year
FROM breaches
WHERE breach_date IS NOT NULL AND industry IS NOT NULL AND industry <> 'Unknown'
GROUP BY industry
