-- uses: fallback_queries, build_gazetteer
-- Each place's first answered query with each geocoder, or its last query if none is answered.
SELECT address, municipality, provider, if(latitude IS NULL, NULL, match_level) AS match_level,
    try_order AS queries_tried, latitude, longitude
FROM fallback_queries
LEFT JOIN build_gazetteer USING (provider, query_text)
QUALIFY row_number() OVER (
    PARTITION BY address, municipality, provider ORDER BY latitude IS NULL, if(latitude IS NULL, -try_order, try_order)
) = 1
