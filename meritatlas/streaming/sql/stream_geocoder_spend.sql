-- uses: answered_calls
SELECT *, sum(cost_usd) OVER (PARTITION BY provider ORDER BY call_date) AS running_cost_usd
FROM (
    SELECT provider, make_timestamp(epoch_us(requested_at))::DATE AS call_date, count(DISTINCT call_id) AS calls,
        count(DISTINCT call_id) FILTER (call_id IN (SELECT call_id FROM answered_calls)) AS answered,
        100 * count(DISTINCT call_id) FILTER (call_id IN (SELECT call_id FROM answered_calls)) / calls AS success_pct,
        calls * if(provider = 'primary', 5, 0) / 1000 AS cost_usd
    FROM geocoder_calls
    WHERE provider IN ('primary', 'backup')
    GROUP BY provider, call_date
)
