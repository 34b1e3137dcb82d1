-- uses: probe_caches, cache_only_run, full_extraction_run
SELECT row_id, school_id, municipality,
    if(address_state = 'hit', 'coord_' || coord_state, 'address_' || address_state) AS reason,
    row_id IN (SELECT row_id FROM full_extraction_run) AS full_run_maps
FROM probe_caches
ANTI JOIN cache_only_run USING (row_id)
