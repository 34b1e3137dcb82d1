-- uses: merge_yearly_results, cached_points, palette
SELECT school_year, school_id, school_name, municipality, address, merit_value, owner_type AS school_type,
    latitude, longitude, color,
    row_number() OVER (PARTITION BY school_year ORDER BY merit_value DESC, school_id) AS merit_rank
FROM (
    SELECT *, coalesce((merit_value - min(merit_value) OVER scope)
        / nullif(max(merit_value) OVER scope - min(merit_value) OVER scope, 0), 0) AS normalized
    FROM merge_yearly_results
    JOIN address_cache USING (school_id)
    JOIN cached_points ON cache_key = address || '|' || coalesce(municipality, 'nan')
    WHERE address <> '' AND latitude IS NOT NULL
    WINDOW scope AS (PARTITION BY school_year)
)
JOIN palette ON band = least(floor(normalized * 10), 9)
