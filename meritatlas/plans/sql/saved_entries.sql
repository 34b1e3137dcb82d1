-- uses: saved_spellings
-- The winning entry of each key among the readable cache files.
SELECT kind, entry_key, saved_key, value, file_id, saved_at
FROM saved_spellings
QUALIFY row_number() OVER (PARTITION BY kind, entry_key ORDER BY saved_at DESC, file_id DESC, place DESC) = 1
