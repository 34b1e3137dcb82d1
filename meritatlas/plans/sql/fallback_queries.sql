-- uses: probe_caches, run_addresses
-- Each geocoder's queries, in order, for every place that a valid row has with or without a full run.
SELECT address, municipality, provider, match_level, query_text,
    row_number() OVER (PARTITION BY address, municipality, provider ORDER BY level)::INT AS try_order
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS level, unnest(['full', 'address', 'first_token', 'municipality']) AS match_level,
        unnest([
            address || ', ' || town,
            address || ', Sweden',
            nullif(regexp_extract(address, '[^\s\v\x85\p{Z}]+'), '') || ', ' || town,
            town
        ]) AS query_text
    FROM (
        SELECT *, coalesce(municipality, 'nan') || ', Sweden' AS town, unnest(['primary', 'backup']) AS provider
        FROM (SELECT address, municipality FROM probe_caches UNION SELECT address, municipality FROM run_addresses)
    )
)
WHERE query_text IS NOT NULL AND (provider = 'backup' OR match_level <> 'first_token')
