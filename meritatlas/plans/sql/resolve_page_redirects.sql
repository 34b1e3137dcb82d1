-- uses: fetches, current_addresses
WITH RECURSIVE links AS (
    SELECT school_id, redirect_id
    FROM fetches
    WHERE school_id IS NOT NULL AND status BETWEEN 200 AND 399
    QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
        AND status >= 300 AND redirect_id IS NOT NULL
), walks AS (
    SELECT school_id, redirect_id AS reached, [school_id] AS passed FROM links
    UNION ALL
    SELECT w.school_id, l.redirect_id, list_append(passed, reached)
    FROM walks w JOIN links l ON l.school_id = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT school_id FROM links)
)
SELECT l.school_id, reached AS final_id, len(passed)::INT AS hops, reached IS NULL AS in_loop, page_address AS address
FROM links l
LEFT JOIN ends e ON e.school_id = l.school_id
LEFT JOIN current_addresses a ON a.school_id = reached
