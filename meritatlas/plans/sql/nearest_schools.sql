-- uses: school_distances
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY distance_m, other_row_id))::INT AS nearness,
    other_row_id AS neighbor_row_id, distance_m, other_lead AS merit_gap
FROM school_distances
WHERE distance_m <= 10000
QUALIFY nearness <= 3
