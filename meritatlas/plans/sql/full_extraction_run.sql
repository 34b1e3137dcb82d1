-- uses: run_points, palette
SELECT row_id, school_id, school_name, municipality, coalesce(address, municipality) AS address, merit_value,
    latitude, longitude, color
FROM (
    SELECT *, coalesce((merit_value - min(merit_value) OVER scope)
        / nullif(max(merit_value) OVER scope - min(merit_value) OVER scope, 0), 0) AS normalized
    FROM run_points
    WHERE provider = 'primary' AND latitude IS NOT NULL
    WINDOW scope AS ()
)
JOIN palette ON band = least(floor(normalized * 10), 9)
