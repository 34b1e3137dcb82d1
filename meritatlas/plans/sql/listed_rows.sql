-- The rows with a school id, and their figures as numbers where they are numbers.
SELECT * EXCLUDE (figures), figures[1] AS merit_value, figures[2] AS pupils, figures[3] AS passed
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN [
            replace(regexp_replace(raw, '^[\s\v]+|[\s\v]+$', '', 'g'), ',', '.')
            FOR raw IN [merit_raw, pupils_raw, passed_raw]
        ]
    ] AS figures
    FROM school_results
    WHERE school_id <> ''
)
