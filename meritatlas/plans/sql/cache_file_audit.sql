SELECT file_id, kind, saved_at,
    CASE WHEN kind NOT IN ('address', 'coord') THEN 'unknown_kind' WHEN body IS NULL THEN 'no_body'
        WHEN try(json_type(body)) = 'OBJECT' THEN 'ok' ELSE 'not_a_json_object' END AS verdict,
    CASE WHEN verdict = 'ok' THEN len(json_keys(body)) END AS entries
FROM cache_files
