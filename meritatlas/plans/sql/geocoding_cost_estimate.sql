-- uses: run_points
SELECT scenario, count(row_id) AS lookups, coalesce(sum(queries_tried), 0)::BIGINT AS requests,
    requests * 5 / 1000 AS cost_usd
FROM (VALUES ('no_cache'), ('cold_cache'), ('warm_cache')) AS scenarios(scenario)
LEFT JOIN run_points ON provider = 'primary' AND CASE scenario
    WHEN 'no_cache' THEN true WHEN 'cold_cache' THEN nth_of_key = 1 ELSE nth_of_key = 1 AND NOT point_cached END
GROUP BY scenario
