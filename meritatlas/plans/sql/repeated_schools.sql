-- uses: clean_school_results
SELECT school_id, count(*) AS listings, max(row_id) AS last_row_id,
    min(merit_value) AS min_merit, max(merit_value) AS max_merit,
    CASE WHEN min_merit < max_merit THEN 'revised_merit'
        WHEN count(DISTINCT [school_name, municipality, owner_type]) > 1 THEN 'other_details'
        ELSE 'copy' END AS finding
FROM clean_school_results
GROUP BY school_id
HAVING listings > 1
