-- uses: full_extraction_run
SELECT f.* EXCLUDE (school_name), match_level
FROM full_extraction_run f JOIN run_points USING (row_id)
WHERE provider = 'primary'
