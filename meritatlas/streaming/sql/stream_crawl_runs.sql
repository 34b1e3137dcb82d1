-- uses: fetches
WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY worker_id ORDER BY fetched_at) AS pause
    FROM fetches
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY worker_id ORDER BY fetched_at) AS run FROM marked
)
SELECT worker_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) / (nullif(epoch_us(ended_at) - epoch_us(started_at), 0) / 1e6) AS fetches_per_second
FROM numbered
GROUP BY worker_id, run
