-- uses: listed_rows, cached_points
SELECT 'address' AS cache_name, school_id AS entry_key, coalesce(address, '') = '' AS was_failure
FROM address_cache
ANTI JOIN listed_rows USING (school_id)
UNION ALL
SELECT 'coord', cache_key, latitude IS NULL
FROM cached_points
WHERE cache_key NOT IN (
    SELECT coalesce(nullif(address, ''), 'None') || '|' || coalesce(municipality, 'nan')
    FROM listed_rows LEFT JOIN address_cache USING (school_id)
)
