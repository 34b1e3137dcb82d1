-- Every line of the raw exports with its file's verdict, its fields and, for data lines, its outcome.
WITH split AS (
    SELECT *, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS fields
    FROM stat_lines
), named AS (
    SELECT l.*, len(l.fields) > len(names) AS is_too_long, l.line_no > 6 AND l.line <> '' AS is_data,
        CASE WHEN names IS NULL THEN 'no_header'
            WHEN list_has_all(names, ['Skol-enhetskod', 'Skola', 'Skolkommun', 'Genomsnittligt meritvärde (17 ämnen)'])
            THEN 'ok' ELSE 'missing_column' END AS verdict,
        nullif(fields[list_position(names, 'Skol-enhetskod')], '') AS school_id,
        nullif(fields[list_position(names, 'Skola')], '') AS school_name,
        nullif(fields[list_position(names, 'Skolkommun')], '') AS municipality,
        if('Typ av huvudman' IN names, nullif(fields[list_position(names, 'Typ av huvudman')], ''), 'Unknown') AS owner_type,
        replace(regexp_replace(fields[list_position(names, 'Genomsnittligt meritvärde (17 ämnen)')],
            '^[\s\v]+|[\s\v]+$', '', 'g'), ',', '.') AS merit_text
    FROM split l
    LEFT JOIN (SELECT file_name, fields AS names FROM split WHERE line_no = 6) USING (file_name)
)
SELECT *,
    CASE WHEN regexp_full_match(merit_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(merit_text AS DOUBLE)) THEN try_cast(merit_text AS DOUBLE) END AS merit_value,
    CASE WHEN verdict <> 'ok' OR NOT is_data THEN NULL WHEN is_too_long THEN 'too_long'
        WHEN school_id IS NULL THEN 'no_id' WHEN merit_value IS NULL THEN 'no_merit' ELSE 'accepted' END AS outcome
FROM named
