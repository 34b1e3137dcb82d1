-- uses: fetches, extract_page_addresses
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
    count(address) AS with_address,
    count(*) FILTER (status = 200 AND address IS NULL) AS without_address,
    count(*) FILTER (status BETWEEN 300 AND 399) AS redirected,
    count(*) - with_address - without_address - redirected AS failed,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM fetches
JOIN extract_page_addresses USING (fetch_id)
GROUP BY hour_start
