-- uses: answered_calls
SELECT *
FROM answered_calls
QUALIFY row_number() OVER (PARTITION BY provider, query_text ORDER BY requested_at DESC, call_id DESC) = 1
