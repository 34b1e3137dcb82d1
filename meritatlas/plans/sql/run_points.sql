-- uses: run_addresses, cached_points, geocoded_places
-- Every valid row with the point that a run with each geocoder gives it.
SELECT r.*, provider, queries_tried, c.cache_key IS NOT NULL AS point_cached, row_number() OVER same_key AS nth_of_key,
    if(point_cached, c.latitude, first_value(g.latitude) OVER same_key) AS latitude,
    if(point_cached, c.longitude, first_value(g.longitude) OVER same_key) AS longitude,
    if(point_cached, 'cache', first_value(g.match_level) OVER same_key) AS match_level
FROM run_addresses r
JOIN geocoded_places g ON r.address IS NOT DISTINCT FROM g.address AND r.municipality IS NOT DISTINCT FROM g.municipality
LEFT JOIN cached_points c ON c.cache_key = r.cache_key
WINDOW same_key AS (PARTITION BY provider, r.cache_key ORDER BY merit_rank)
