-- uses: clean_school_results
SELECT row_id, school_id, school_name, merit_value,
    row_number() OVER (ORDER BY merit_value DESC, school_id, row_id) AS merit_rank,
    count(*) OVER () AS ranked_total
FROM clean_school_results
