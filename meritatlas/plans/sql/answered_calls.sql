-- Every call that got a possible point, once.
SELECT DISTINCT provider, query_text, latitude, longitude, call_id, requested_at
FROM (
    SELECT *,
        CASE provider WHEN 'primary' THEN results[1].geometry.location.lat WHEN 'backup' THEN place.latitude END AS latitude,
        CASE provider WHEN 'primary' THEN results[1].geometry.location.lng WHEN 'backup' THEN place.longitude END AS longitude
    FROM geocoder_calls
)
WHERE status = 'OK' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
