-- uses: saved_entries
SELECT entry_key AS school_id, saved_key AS saved_id, value ->> '$' AS address,
    CASE WHEN entry_key IN (SELECT school_id FROM address_cache) THEN 'already_cached'
        WHEN entry_key IN (SELECT school_id FROM school_results) THEN 'restored'
        ELSE 'unlisted' END AS outcome
FROM saved_entries
WHERE kind = 'address' AND entry_key IN (SELECT entry_key FROM saved_spellings WHERE saved_key <> entry_key)
