-- uses: cached_points
SELECT 'address' AS cache_name, school_id AS entry_key, address, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM address_cache
UNION ALL
SELECT 'coord', cache_key, NULL, latitude, longitude FROM cached_points
