-- uses: saved_entries
SELECT entry_key AS cache_key, if(possible, north, NULL) AS latitude, if(possible, east, NULL) AS longitude,
    file_id, saved_at
FROM (
    SELECT *, (value ->> 0)::DOUBLE AS north, (value ->> 1)::DOUBLE AS east,
        north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180 AS possible
    FROM saved_entries
    WHERE kind = 'coord'
)
