-- uses: clean_school_results, cached_points
SELECT row_id, school_id, municipality, address, address_state, wanted_key AS cache_key,
    CASE WHEN c.cache_key IS NULL THEN 'miss' WHEN latitude IS NULL THEN 'negative' ELSE 'hit' END AS coord_state
FROM (
    SELECT s.*, nullif(a.address, '') AS address,
        CASE WHEN a.school_id IS NULL THEN 'miss' WHEN a.address <> '' THEN 'hit' ELSE 'negative' END AS address_state,
        coalesce(nullif(a.address, ''), 'None') || '|' || coalesce(municipality, 'nan') AS wanted_key
    FROM clean_school_results s
    LEFT JOIN address_cache a ON a.school_id = s.school_id
)
LEFT JOIN cached_points c ON c.cache_key = wanted_key
