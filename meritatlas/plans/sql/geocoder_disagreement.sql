-- uses: build_gazetteer
SELECT query_text,
    CASE WHEN a.provider IS NOT NULL AND b.provider IS NOT NULL THEN round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))))::BIGINT END AS distance_m,
    CASE WHEN b.provider IS NULL THEN 'primary_only' WHEN a.provider IS NULL THEN 'backup_only'
        WHEN distance_m <= 1000 THEN 'agree' ELSE 'disagree' END AS verdict
FROM (SELECT * FROM build_gazetteer WHERE provider = 'primary') a
FULL JOIN (SELECT * FROM build_gazetteer WHERE provider = 'backup') b USING (query_text)
