-- uses: probe_caches, geocoded_places
SELECT cache_key, if(latitude IS NULL, NULL, g.provider) AS provider, match_level, latitude, longitude
FROM probe_caches p
JOIN geocoded_places g ON p.address IS NOT DISTINCT FROM g.address AND p.municipality IS NOT DISTINCT FROM g.municipality
WHERE coord_state = 'negative'
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY row_id, latitude IS NULL, g.provider <> 'primary') = 1
