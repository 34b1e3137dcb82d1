-- uses: mapped_rows
WITH measured AS (
    SELECT row_id, school_id, s.municipality, m.municipality AS town,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(centre_lat - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(centre_lat)) * sin(radians(centre_lon - longitude) / 2) ** 2
        ))))::BIGINT AS distance_m
    FROM mapped_rows s, municipalities m
)
SELECT row_id, school_id, municipality, distance_m, first_value(town) OVER by_distance AS nearest_municipality,
    first_value(distance_m) OVER by_distance AS nearest_distance_m
FROM measured
WINDOW by_distance AS (PARTITION BY row_id ORDER BY distance_m, town)
QUALIFY town = municipality AND distance_m > 50000
