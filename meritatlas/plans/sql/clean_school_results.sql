-- uses: listed_rows
SELECT row_id, school_id, school_name, municipality, owner_type, merit_value
FROM listed_rows
WHERE merit_value IS NOT NULL
