-- uses: run_points, answered_calls, cached_places
SELECT row_id, school_id, municipality, address, latitude, longitude
FROM (FROM run_points WHERE provider = 'primary') s
WHERE EXISTS (
    FROM answered_calls a
    WHERE a.query_text = coalesce(s.municipality, 'nan') || ', Sweden'
        AND a.latitude = s.latitude AND a.longitude = s.longitude
) OR EXISTS (
    FROM cached_places c
    WHERE c.address IS NULL AND c.municipality = coalesce(s.municipality, 'nan')
        AND c.latitude = s.latitude AND c.longitude = s.longitude
)
