-- uses: full_extraction_run
SELECT first(row_id ORDER BY merit_value DESC, school_id, row_id) AS top_row_id, latitude, longitude,
    count(*) AS markers, count(DISTINCT school_id) AS schools, count(DISTINCT address) AS addresses,
    min(merit_value) AS min_merit, max(merit_value) AS max_merit
FROM full_extraction_run
GROUP BY latitude, longitude
HAVING schools > 1
