-- Every fetch once, with the school ids in its two URLs.
SELECT * EXCLUDE (ids), ids[1] AS school_id, ids[2] AS redirect_id
FROM (
    SELECT *, [
        nullif(substr([
            parameter FOR parameter IN string_split(regexp_extract(split_part(link, '#', 1), '(?s)\?(.*)', 1), '&')
            IF split_part(parameter, '=', 1) = 'schoolUnitID'
        ][1], length('schoolUnitID=') + 1), '')
        FOR link IN [url, redirect_url]
    ] AS ids
    FROM (SELECT DISTINCT * FROM school_pages)
)
