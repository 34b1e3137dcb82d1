-- uses: clean_school_results, national_rank, current_addresses
-- Every valid row with the address and the key that a full run gives it.
SELECT *, coalesce(address, 'None') || '|' || coalesce(municipality, 'nan') AS cache_key
FROM (
    SELECT s.*, merit_rank, ranked_total, a.school_id IS NOT NULL AS address_cached,
        nullif(if(a.school_id IS NULL, page_address, a.address), '') AS address
    FROM clean_school_results s
    JOIN national_rank USING (row_id)
    LEFT JOIN address_cache a ON a.school_id = s.school_id
    LEFT JOIN current_addresses p ON p.school_id = s.school_id
)
