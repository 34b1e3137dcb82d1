-- uses: named_entities
WITH stripped AS (
    SELECT DISTINCT fetch_id, regexp_replace(html, '(?s)<!--.*?(-->|$)'
        || '|<(?i:script)([\s/][^>]*)?>.*?(</(?i:script)([\s/][^>]*)?(>|$)|$)'
        || '|<(?i:style)([\s/][^>]*)?>.*?(</(?i:style)([\s/][^>]*)?(>|$)|$)'
        || '|<[A-Za-z/!?][^>]*(>|$)', '', 'g') AS text
    FROM school_pages
    WHERE status = 200 AND html IS NOT NULL
), pieces AS (
    SELECT fetch_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT fetch_id, [''] || regexp_extract_all(text, '&#?\w+;|&|[^&]+') AS pieces FROM stripped)
)
SELECT fetch_id, string_agg(coalesce(
    array_to_string([chr(code) FOR code IN codes], ''),
    try(chr(try_cast(regexp_extract(piece, '^&#([0-9]+);', 1) AS INT))),
    try(chr(try_cast('0x' || regexp_extract(piece, '^&#[xX]([0-9a-fA-F]+);', 1) AS INT))),
    piece
), '' ORDER BY place) AS plain_text
FROM pieces
LEFT JOIN named_entities ON entity = piece
GROUP BY fetch_id
