-- uses: mapped_rows, merit_color_bands
SELECT row_id, m.school_id, school_name, municipality, address, m.merit_value, latitude, longitude, tier AS color
FROM mapped_rows m
JOIN merit_color_bands USING (row_id)
