-- uses: listed_rows
SELECT ['municipality', 'county', NULL, 'nation'][grouping(county, municipality) + 1] AS area_level,
    county, municipality, count(*) AS schools, avg(merit_value) AS mean_merit, median(merit_value) AS median_merit,
    sum(merit_value * pupils) FILTER (pupils > 0) / sum(pupils) FILTER (pupils > 0) AS weighted_merit,
    count(*) FILTER (merit_value >= 250) AS green_schools, count(*) FILTER (merit_value < 200) AS red_schools
FROM listed_rows
LEFT JOIN municipalities USING (municipality)
WHERE merit_value IS NOT NULL
GROUP BY ROLLUP (county, municipality)
HAVING schools > 0
