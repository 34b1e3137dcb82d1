-- The coordinate cache with both coordinates null for a failure.
SELECT cache_key, if(possible, coords[1], NULL) AS latitude, if(possible, coords[2], NULL) AS longitude
FROM (SELECT *, coords[1] BETWEEN -90 AND 90 AND coords[2] BETWEEN -180 AND 180 AS possible FROM coord_cache)
