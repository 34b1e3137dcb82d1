-- uses: mapped_rows, national_rank, merit_color_bands
SELECT row_id, m.school_id, m.school_name, municipality, address, m.merit_value, latitude, longitude, tier AS color,
    coalesce(m.school_name, 'nan') || '<br>Merit: ' || m.merit_value || '<br>' || address AS popup
FROM mapped_rows m
JOIN national_rank USING (row_id)
JOIN merit_color_bands USING (row_id)
WHERE merit_rank <= 100
