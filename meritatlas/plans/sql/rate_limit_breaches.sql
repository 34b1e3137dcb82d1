SELECT provider, worker_id, to_timestamp(floor(epoch(requested_at))) AS second_start, count(DISTINCT call_id) AS calls,
    CASE provider WHEN 'primary' THEN 50 WHEN 'backup' THEN 1 END AS allowed,
    count(DISTINCT call_id) FILTER (status = 'THROTTLED') AS throttled
FROM geocoder_calls
GROUP BY provider, worker_id, second_start
HAVING calls > allowed
