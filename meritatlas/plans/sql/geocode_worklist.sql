-- uses: fallback_queries, probe_caches
SELECT q.address, q.municipality, provider, try_order, query_text, count(*) AS school_rows
FROM fallback_queries q
JOIN probe_caches p ON p.address IS NOT DISTINCT FROM q.address AND p.municipality IS NOT DISTINCT FROM q.municipality
WHERE coord_state = 'miss' AND address_state <> 'miss'
GROUP BY ALL
