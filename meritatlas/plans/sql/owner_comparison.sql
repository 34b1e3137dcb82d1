-- uses: national_rank
SELECT owner_name, count(DISTINCT r.school_id) AS schools, count(DISTINCT municipality) AS municipality_count,
    avg(merit_value) AS mean_merit, min(merit_rank) AS best_rank,
    count(*) FILTER (merit_rank * 10 <= ranked_total) AS top_tenth_rows
FROM national_rank r
JOIN school_results USING (row_id)
WHERE owner_name <> ''
GROUP BY owner_name
