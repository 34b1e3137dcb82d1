-- uses: saved_entries
SELECT entry_key AS school_id, value ->> '$' AS address, file_id, saved_at
FROM saved_entries
WHERE kind = 'address'
