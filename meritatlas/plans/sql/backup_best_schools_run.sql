-- uses: run_points, merit_color_bands
SELECT row_id, r.school_id, school_name, municipality, coalesce(address, municipality) AS address, r.merit_value,
    latitude, longitude, tier AS color
FROM run_points r
JOIN merit_color_bands USING (row_id)
WHERE provider = 'backup' AND merit_rank <= 100 AND latitude IS NOT NULL
