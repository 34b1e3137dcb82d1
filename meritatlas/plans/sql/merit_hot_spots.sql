-- uses: map_tile_pyramid, cache_only_run
SELECT tile_x, tile_y, schools, block_schools, block_mean,
    (block_mean - mean)
        / nullif(deviation * sqrt((n - block_schools) / nullif(block_schools * (n - 1), 0)), 0) AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM (
    SELECT t.tile_x, t.tile_y, t.schools, sum(u.schools)::BIGINT AS block_schools,
        sum(u.schools * u.mean_merit) / sum(u.schools) AS block_mean
    FROM map_tile_pyramid t
    JOIN map_tile_pyramid u ON u.zoom = 12 AND abs(t.tile_x - u.tile_x) <= 1 AND abs(t.tile_y - u.tile_y) <= 1
    WHERE t.zoom = 12
    GROUP BY ALL
), (SELECT count(*) AS n, avg(merit_value) AS mean, stddev_pop(merit_value) AS deviation FROM cache_only_run)
