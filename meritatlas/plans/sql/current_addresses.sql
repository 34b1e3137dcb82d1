-- uses: latest_school_pages, extract_page_addresses
-- What each school's newest page shows.
SELECT school_id, address AS page_address, fetched_at
FROM latest_school_pages
JOIN extract_page_addresses USING (fetch_id)
