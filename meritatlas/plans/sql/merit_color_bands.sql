-- uses: clean_school_results, palette
SELECT row_id, school_id, merit_value, normalized, band, color,
    CASE WHEN merit_value >= 250 THEN 'green' WHEN merit_value >= 200 THEN 'orange' ELSE 'red' END AS tier
FROM (
    SELECT *, coalesce((merit_value - min(merit_value) OVER scope)
        / nullif(max(merit_value) OVER scope - min(merit_value) OVER scope, 0), 0) AS normalized
    FROM clean_school_results
    WINDOW scope AS ()
)
JOIN palette ON band = least(floor(normalized * 10), 9)
