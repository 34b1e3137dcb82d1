-- uses: palette, map_summary, cache_only_run
SELECT band, color,
    min_merit + (max_merit - min_merit) * (band / 10) AS range_start,
    min_merit + (max_merit - min_merit) * ((band + 1) / 10) AS range_end,
    (SELECT count(*) FROM cache_only_run r WHERE r.color = palette.color) AS schools
FROM palette, map_summary
