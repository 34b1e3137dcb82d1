-- uses: current_addresses
SELECT school_id, address AS cached_address, page_address, fetched_at,
    if(address <> '', 'changed', 'recovered') AS finding
FROM address_cache
JOIN current_addresses USING (school_id)
WHERE page_address IS NOT NULL AND page_address IS DISTINCT FROM address
