-- uses: cached_points
-- The cached points with their key cut at its last '|'.
SELECT *, nullif(regexp_extract(cache_key, '(?s)^(.*)\|', 1), 'None') AS address,
    split_part(cache_key, '|', -1) AS municipality
FROM cached_points
WHERE latitude IS NOT NULL AND contains(cache_key, '|')
