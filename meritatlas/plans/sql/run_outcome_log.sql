-- uses: run_points
SELECT row_id, school_id, address,
    CASE WHEN address_cached OR merit_rank > min(merit_rank) OVER (PARTITION BY school_id) THEN 'CACHED'
        WHEN address IS NOT NULL THEN 'NEW' ELSE 'FAILED' END AS address_status,
    if(latitude IS NULL, 'FAIL', 'OK') AS coord_status, latitude, longitude
FROM run_points
WHERE provider = 'primary'
