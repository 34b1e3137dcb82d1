-- uses: fetches, extract_page_addresses
WITH marked AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY school_id ORDER BY fetched_at, fetch_id) AS is_change
    FROM fetches
    JOIN extract_page_addresses USING (fetch_id)
    WHERE school_id IS NOT NULL AND address IS NOT NULL
), numbered AS (
    SELECT *, (count_if(is_change) OVER (PARTITION BY school_id ORDER BY fetched_at, fetch_id))::INT AS version
    FROM marked
)
SELECT school_id, version, address, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY school_id ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered
GROUP BY school_id, version, address
