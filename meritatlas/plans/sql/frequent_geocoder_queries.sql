SELECT provider, query_text, count(DISTINCT call_id) AS estimated_calls
FROM geocoder_calls
GROUP BY provider, query_text
QUALIFY estimated_calls * 1000 >= sum(estimated_calls) OVER (PARTITION BY provider)
