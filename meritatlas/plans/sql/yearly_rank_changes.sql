-- uses: merge_yearly_results
WITH ranks AS (
    SELECT school_year, school_id, merit_value,
        row_number() OVER (PARTITION BY school_year ORDER BY merit_value DESC, school_id) AS merit_rank
    FROM merge_yearly_results
)
SELECT r.*, p.merit_value AS previous_merit, p.merit_rank AS previous_rank,
    r.merit_value - p.merit_value AS merit_change, p.merit_rank - r.merit_rank AS places_gained
FROM ranks r
LEFT JOIN ranks p ON p.school_id = r.school_id AND p.school_year = r.school_year - 1
