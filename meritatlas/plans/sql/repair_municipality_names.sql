-- uses: clean_school_results, ingest_statistics_files
SELECT row_id, school_id, municipality, coalesce(by_spelling, by_history) AS registered_name,
    CASE WHEN by_spelling IS NOT NULL THEN 'spelling' WHEN by_history IS NOT NULL THEN 'history' ELSE 'none' END AS method
FROM (
    SELECT *,
        (
            SELECT min(m.municipality)
            FROM municipalities m
            WHERE regexp_extract_all(lower(m.municipality), '[^\s\v\x85\p{Z}]+')
                = regexp_extract_all(lower(s.municipality), '[^\s\v\x85\p{Z}]+')
        ) AS by_spelling,
        (
            SELECT y.municipality
            FROM ingest_statistics_files y
            JOIN municipalities m ON m.municipality = y.municipality
            WHERE y.school_id = s.school_id
            ORDER BY school_year DESC, published_at DESC, file_name DESC, line_no DESC
            LIMIT 1
        ) AS by_history
    FROM clean_school_results s
    ANTI JOIN municipalities USING (municipality)
)
