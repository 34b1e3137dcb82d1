-- uses: run_addresses
SELECT school_id, address, false AS is_new FROM address_cache
UNION
SELECT school_id, address, true FROM run_addresses WHERE NOT address_cached
