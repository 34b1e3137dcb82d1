-- uses: export_lines
SELECT file_name, verdict, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (outcome = 'too_long') AS too_long, count(*) FILTER (outcome = 'no_id') AS no_id,
    count(*) FILTER (outcome = 'no_merit') AS no_merit, count(*) FILTER (outcome = 'accepted') AS accepted,
    min(merit_value) FILTER (outcome = 'accepted') AS min_merit, max(merit_value) FILTER (outcome = 'accepted') AS max_merit
FROM export_lines
GROUP BY file_name, verdict
