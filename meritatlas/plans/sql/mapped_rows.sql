-- uses: clean_school_results, cached_points
-- The valid rows that both caches can place.
SELECT s.*, address, latitude, longitude
FROM clean_school_results s
JOIN address_cache USING (school_id)
JOIN cached_points ON cache_key = address || '|' || coalesce(municipality, 'nan')
WHERE address <> '' AND latitude IS NOT NULL
