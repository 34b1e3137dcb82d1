-- uses: export_lines
SELECT file_name, line_no, school_year, published_at, school_id, school_name, municipality, owner_type, merit_value
FROM export_lines
WHERE outcome = 'accepted'
