-- uses: fetches, latest_school_pages, extract_page_addresses
SELECT school_id, address, NULL::BIGINT AS fetch_id, false AS is_new FROM address_cache
UNION ALL
SELECT school_id, address, fetch_id, true
FROM (SELECT school_id FROM fetches WHERE school_id IS NOT NULL EXCEPT SELECT school_id FROM address_cache)
LEFT JOIN latest_school_pages USING (school_id)
LEFT JOIN extract_page_addresses USING (fetch_id)
