-- uses: run_outcome_log, clean_school_results
SELECT (SELECT count(*) FROM school_results) AS loaded, count(*) AS processed, count(latitude) AS mapped,
    100 * mapped / nullif(processed, 0) AS success_pct,
    count(*) FILTER (address_status = 'CACHED') AS cache_hits,
    count(*) FILTER (address IS NULL) AS failed_addresses,
    count(*) FILTER (coord_status = 'FAIL') AS failed_geocoding,
    min(merit_value) AS min_merit, max(merit_value) AS max_merit,
    avg(merit_value) FILTER (coord_status = 'OK') AS mean_merit
FROM run_outcome_log
JOIN clean_school_results USING (row_id)
