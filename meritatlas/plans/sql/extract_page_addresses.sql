-- uses: page_text
WITH split AS (
    SELECT fetch_id,
        [regexp_replace(line, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
         FOR line IN string_split(plain_text, chr(10))] AS lines,
        regexp_extract(plain_text, 'Adress:?[\s\v\x85\p{Z}]*([^\n]+)', 1) AS loose
    FROM page_text
), found AS (
    SELECT fetch_id,
        [lines[n + 1] FOR n IN range(1, len(lines)) IF lines[n] = 'Adress' AND length(lines[n + 1]) > 3][1] AS by_line,
        nullif(regexp_replace(loose, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '') AS by_pattern
    FROM split
)
SELECT fetch_id, coalesce(by_line, by_pattern) AS address,
    CASE WHEN by_line IS NOT NULL THEN 'next_line' WHEN by_pattern IS NOT NULL THEN 'pattern' ELSE 'none' END AS method
FROM (SELECT DISTINCT fetch_id FROM school_pages)
LEFT JOIN found USING (fetch_id)
