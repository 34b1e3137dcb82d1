-- uses: mapped_rows
-- Every mapped row with every mapped row of another school.
SELECT a.row_id, b.row_id AS other_row_id, b.owner_type AS other_type, b.merit_value - a.merit_value AS other_lead,
    round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))))::BIGINT AS distance_m
FROM mapped_rows a
JOIN mapped_rows b ON a.school_id <> b.school_id
