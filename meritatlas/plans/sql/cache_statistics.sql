-- uses: probe_caches, cached_points
SELECT 'address' AS cache_name, count(*) AS entries, count(nullif(address, '')) AS usable, entries - usable AS failures,
    (SELECT count(DISTINCT school_id) FROM probe_caches WHERE address_state <> 'miss') AS wanted_present,
    (SELECT count(DISTINCT school_id) FROM probe_caches WHERE address_state = 'miss') AS wanted_missing
FROM address_cache
UNION ALL
SELECT 'coord', count(*), count(latitude), count(*) - count(latitude),
    (SELECT count(DISTINCT cache_key) FROM probe_caches WHERE coord_state <> 'miss'),
    (SELECT count(DISTINCT cache_key) FROM probe_caches WHERE coord_state = 'miss')
FROM cached_points
