-- uses: mapped_rows, school_distances
SELECT row_id, school_id, nearest.other_row_id AS municipal_row_id, nearest.distance_m, -nearest.other_lead AS merit_gap
FROM mapped_rows
LEFT JOIN (
    SELECT row_id, min(struct_pack(distance_m, other_row_id, other_lead)) AS nearest
    FROM school_distances
    WHERE other_type = 'Kommunal'
    GROUP BY row_id
) USING (row_id)
WHERE owner_type = 'Enskild'
