-- uses: cached_places, build_gazetteer
WITH asked AS (
    SELECT cache_key, municipality, unnest([1, 2, 3]) AS try_order, unnest([
        coalesce(address || ', ', '') || municipality || ', Sweden',
        address || ', Sweden',
        nullif(regexp_extract(address, '[^\s\v\x85\p{Z}]+'), '') || ', ' || municipality || ', Sweden'
    ]) AS query_text
    FROM cached_places
), options AS (
    SELECT cache_key, municipality, 'cached' AS source, NULL AS try_order, latitude, longitude FROM cached_places
    UNION ALL
    SELECT cache_key, municipality, 'swapped', 0, longitude, latitude FROM cached_places WHERE abs(longitude) <= 90
    UNION ALL
    SELECT cache_key, municipality, provider, try_order, latitude, longitude
    FROM asked JOIN build_gazetteer USING (query_text)
), measured AS (
    SELECT *, round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(centre_lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(centre_lat)) * sin(radians(centre_lon - longitude) / 2) ** 2
    ))))::BIGINT AS distance_m
    FROM options JOIN municipalities USING (municipality)
), best AS (
    SELECT * FROM measured WHERE distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY try_order, source = 'backup') = 1
)
SELECT cache_key, stray.distance_m, best.source, best.latitude, best.longitude
FROM measured stray LEFT JOIN best USING (cache_key)
WHERE stray.source = 'cached' AND stray.distance_m > 50000
