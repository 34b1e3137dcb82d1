-- uses: cache_only_run
SELECT zoom,
    least(greatest(floor(2 ** zoom * (longitude + 180) / 360), 0), 2 ** zoom - 1)::INT AS tile_x,
    least(greatest(floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2), 0), 2 ** zoom - 1)::INT AS tile_y,
    count(*) AS schools, avg(merit_value) AS mean_merit, min(merit_rank) AS best_rank
FROM (SELECT *, unnest(range(5, 13))::INT AS zoom FROM cache_only_run)
GROUP BY ALL
