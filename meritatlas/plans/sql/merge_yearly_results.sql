-- uses: ingest_statistics_files
SELECT school_year, school_id, school_name, municipality, owner_type, merit_value, file_name,
    count(*) OVER (PARTITION BY school_year, school_id) AS versions
FROM ingest_statistics_files
QUALIFY row_number() OVER (PARTITION BY school_year, school_id ORDER BY published_at DESC, file_name DESC, line_no DESC) = 1
