-- uses: run_points
SELECT row_id, school_id, address, latitude, longitude,
    CASE WHEN address_cached THEN 'cache'
        WHEN min(merit_rank) OVER (PARTITION BY school_id) <= ranked_total // 2 THEN 'before_stop'
        ELSE 'after_restart' END AS address_origin,
    CASE WHEN point_cached THEN 'cache'
        WHEN min(merit_rank) OVER (PARTITION BY cache_key) <= ranked_total // 2 THEN 'before_stop'
        ELSE 'after_restart' END AS point_origin
FROM run_points
WHERE provider = 'primary'
