-- uses: mapped_rows
SELECT school_id, nullif(school_name, '') AS school_name, nullif(municipality, '') AS municipality, address,
    merit_value, nullif(owner_type, '') AS school_type, latitude, longitude
FROM mapped_rows
