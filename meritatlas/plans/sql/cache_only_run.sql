-- uses: mapped_rows, palette
SELECT row_id, school_id, school_name, municipality, address, merit_value, latitude, longitude, color,
    row_number() OVER (ORDER BY merit_value DESC, school_id, row_id) AS merit_rank,
    count(*) OVER () AS ranked_total
FROM (
    SELECT *, coalesce((merit_value - min(merit_value) OVER scope)
        / nullif(max(merit_value) OVER scope - min(merit_value) OVER scope, 0), 0) AS normalized
    FROM mapped_rows
    WINDOW scope AS ()
)
JOIN palette ON band = least(floor(normalized * 10), 9)
