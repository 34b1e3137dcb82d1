-- uses: cache_file_audit
-- Every entry of the readable cache files, with its key as saved and as repaired.
SELECT *, if(kind = 'address', regexp_replace(key, '\.0$', ''), key) AS saved_key,
    if(kind = 'address' AND regexp_full_match(saved_key, '[0-9]{1,7}'), lpad(saved_key, 8, '0'), saved_key) AS entry_key
FROM (
    SELECT *, unnest(json_keys(body)) AS key, unnest(json_extract(body, '$.*')) AS value,
        generate_subscripts(json_keys(body), 1) AS place
    FROM (
        SELECT a.*, if(verdict = 'ok', body, '{}') AS body FROM cache_files JOIN cache_file_audit a USING (file_id)
    )
)
