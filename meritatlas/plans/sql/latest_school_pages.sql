-- uses: fetches
SELECT school_id, fetch_id, fetched_at, html, all_fetches AS fetches
FROM (SELECT *, count(*) OVER (PARTITION BY school_id) AS all_fetches FROM fetches)
WHERE school_id IS NOT NULL AND status = 200
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
