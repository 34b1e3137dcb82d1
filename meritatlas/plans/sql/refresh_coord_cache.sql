-- uses: run_points, cached_points
SELECT *, false AS is_new FROM cached_points
UNION
SELECT cache_key, latitude, longitude, true FROM run_points WHERE provider = 'primary' AND NOT point_cached
